"""Login feature pipeline: reject reason and the 12-column feature row.

Every input shape (topic message, page element, CSV line, landed row) is first brought to
the landed-dataset columns (``RECORD_COLUMNS``). From there one rule set decides the reject
reason and derives the features, so batch and streaming jobs agree by construction.

The checks are computed once per row in a few chained projections (``with_checks``); both the
reason and the features read those columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.fields import (
    first_word_or_other,
    flag_or,
    login_time_of,
    parse_user_id,
    timestamp_valid,
    to_int32,
)
from authlens.functions.ip import with_ip_analysis
from authlens.functions.json_codec import (
    json_is_record,
    normalized_from_json,
    parse_record_json,
)
from authlens.schema import FEATURE_COLUMNS, RECORD_COLUMNS


class FlagDefaults(NamedTuple):
    """What a feature row says where a flag is unknown: a successful login from a harmless address that
    took over the account. None keeps it unknown."""

    login_successful: bool | None = True
    is_attack_ip: bool | None = False
    is_account_takeover: int | None = 1


DEFAULTS = FlagDefaults()
UNKNOWN = FlagDefaults(None, None, None)


def with_checks(normalized: DataFrame, has_json: bool) -> DataFrame:
    """Add the per-row checks and ``reason`` (null when the record is accepted).

    Reasons, first match wins: bad_json (messages only: ``is_record`` false), bad_user_id,
    bad_timestamp, bad_ip. Helper columns: ``_uid`` (parsed user id), ``_ts_ok``, and the
    address analysis ``_ip_*`` of ``with_ip_analysis``.
    """
    s1 = normalized.withColumns(
        {
            "_uid": parse_user_id(F.col("user_id")),
            "_ts_ok": timestamp_valid(F.col("login_timestamp")),
        }
    )
    s2 = with_ip_analysis(s1, "ip_address", prefix="_ip_")
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if has_json:
        reason = F.when(~F.col("is_record"), F.lit("bad_json"))
    reason = (
        reason.when(F.col("_uid").isNull(), F.lit("bad_user_id"))
        .when(~F.col("_ts_ok"), F.lit("bad_timestamp"))
        .when(~F.col("_ip_kind").isin("ipv4", "ipv6"), F.lit("bad_ip"))
    )
    return s2.withColumn("reason", reason)


def feature_columns(defaults: FlagDefaults = DEFAULTS) -> list[Column]:
    """The 12 feature columns, in table order, from a frame that went through ``with_checks``."""
    return [
        F.col("_uid").alias("user_id"),
        F.when(F.col("_ts_ok"), F.substring("login_timestamp", 12, 2).cast("int")).alias(
            "login_hour"
        ),
        F.col("_ip_int32").alias("ip_address"),
        F.col("country").alias("country"),
        to_int32(F.col("asn")).alias("asn"),
        F.col("user_agent").alias("user_agent_string"),
        F.col("device_type").alias("device_type"),
        flag_or(F.col("login_successful"), defaults.login_successful).alias("login_successful"),
        flag_or(F.col("is_attack_ip"), defaults.is_attack_ip).alias("is_attack_ip"),
        flag_or(F.col("is_account_takeover").cast("int"), defaults.is_account_takeover).alias("is_account_takeover"),
        first_word_or_other(F.col("browser_name_version")).alias("browser_name"),
        first_word_or_other(F.col("os_name_version")).alias("os_name"),
    ]


def login_time_columns() -> list[Column]:
    """``login_time`` (timestamp_ntz, the wall-clock time written) and ``login_date``."""
    ts = F.col("login_timestamp")
    ok = F.col("_ts_ok")
    return [
        F.when(ok, login_time_of(ts)).alias("login_time"),
        F.when(ok, F.to_date(F.substring(ts, 1, 10), "yyyy-MM-dd")).alias("login_date"),
    ]


def normalize_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic messages -> landed-dataset columns plus ``is_record`` and the envelope columns.

    ``keep`` lists envelope columns to carry (default: partition, offset, timestamp, value).
    """
    keep = keep if keep is not None else ["partition", "offset", "timestamp", "value"]
    carry = [F.col(c) for c in keep]
    parsed = messages.select(
        *carry,
        parse_record_json(F.col("value").cast("string")).alias("_rec"),
        F.col("value").alias("_value"),
    )
    return parsed.select(
        *carry,
        json_is_record(F.col("_value"), F.col("_rec")).alias("is_record"),
        *normalized_from_json(F.col("_rec")),
    )


def rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Selection happens inside a generator (``explode`` of a zero- or one-element array)
    rather than a ``Filter``. A filter on a derived column would be pushed below the
    projections that derive it, copying the JSON parse and address checks into the filter
    condition; here the checks run once per row. The row's columns pass through the
    generator, so columns unused downstream are still pruned from the scan.
    """
    marked = df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_rw_keep"))
    return marked.select(*columns)


def landed_normalized(records: DataFrame) -> DataFrame:
    """The landed dataset already has the normalized columns; select them in order."""
    return records.select(*RECORD_COLUMNS)


__all__ = [
    "FEATURE_COLUMNS",
    "feature_columns",
    "landed_normalized",
    "login_time_columns",
    "normalize_messages",
    "rows_where",
    "with_checks",
]
