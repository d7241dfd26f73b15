"""Topic messages to feature rows and rejects, and landed records to accepted logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators.features import (
    DEFAULTS,
    FlagDefaults,
    feature_columns,
    rows_where,
    landed_normalized,
    login_time_columns,
    normalize_messages,
    with_checks,
)
from authlens.schema import FEATURE_COLUMNS
from authlens.session import use_utc
from authlens.sources import tables


def classified_messages(messages: DataFrame) -> DataFrame:
    """Messages with normalized record columns and ``reason`` (null when accepted)."""
    return with_checks(normalize_messages(messages), has_json=True)


DERIVED_TIME_COLUMNS = ("login_time", "login_date")


def carry_columns(carry: tuple[str, ...] | list[str]) -> list:
    """Columns to keep beside the features: envelope columns by name, plus the derived
    ``login_time`` and ``login_date``."""
    derived = dict(zip(DERIVED_TIME_COLUMNS, login_time_columns()))
    return [derived[name] if name in derived else F.col(name) for name in carry]


def message_features(
    messages: DataFrame, carry: tuple[str, ...] = ("partition", "offset"), defaults: FlagDefaults = DEFAULTS
) -> DataFrame:
    """Accepted messages as 12-column feature rows followed by the ``carry`` columns. ``defaults`` stand
    for unknown flags."""
    c = classified_messages(messages)
    return rows_where(c, F.col("reason").isNull(), [*feature_columns(defaults), *carry_columns(carry)])


def message_rejects(messages: DataFrame) -> DataFrame:
    """Rejected messages: position, first reason that applies and the value unchanged."""
    c = classified_messages(messages)
    cols = [F.col(x) for x in ("partition", "offset", "reason", "value")]
    return rows_where(c, F.col("reason").isNotNull(), cols)


def login_features(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted topic message as a feature row, keyed by its partition and offset."""
    return message_features(tables.login_messages(spark, base))


def login_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every topic message that cannot become a feature row, with its reason."""
    return message_rejects(tables.login_messages(spark, base))


def classified_records(records: DataFrame) -> DataFrame:
    """Landed rows with ``reason`` (null when accepted); rows are not deduplicated here."""
    return with_checks(landed_normalized(records), has_json=False)


def accepted_logins(records: DataFrame) -> DataFrame:
    """Accepted landed rows, each ``record_index`` once, with features and login time.

    Columns: record_index, the 12 feature columns, ip_text (address as written),
    browser_name_version, os_name_version, round_trip_ms, takeover_label and attack_label (the
    flags as stored, null if unknown), login_time (timestamp_ntz as written), login_date. Rows are filtered and projected before the deduplicating shuffle,
    so only accepted rows and needed columns are exchanged; copies of a row share its
    ``record_index`` and are identical, so which copy survives does not matter.
    """
    c = classified_records(records)
    projected = rows_where(
        c,
        F.col("reason").isNull(),
        [
            F.col("record_index"),
            *feature_columns(),
            F.col("ip_address").alias("ip_text"),
            F.col("browser_name_version"),
            F.col("os_name_version"),
            F.col("round_trip_ms"),
            F.col("is_account_takeover").alias("takeover_label"),
            F.col("is_attack_ip").alias("attack_label"),
            *login_time_columns(),
        ],
    )
    return projected.dropDuplicates(["record_index"])


def logins(spark: SparkSession, base: str) -> DataFrame:
    """``accepted_logins`` of the landed dataset under ``base``, in a UTC session."""
    use_utc(spark)
    return accepted_logins(tables.login_records(spark, base))


__all__ = [
    "FEATURE_COLUMNS",
    "accepted_logins",
    "classified_messages",
    "classified_records",
    "login_features",
    "login_rejects",
    "logins",
    "message_features",
    "message_rejects",
]


# DuckDB SQL (over views named like the tables) stating the accepted logins independently of
# the Spark code: each record once, the three checks, and the derived columns. Query SQL
# elsewhere starts with this WITH clause and selects from ``logins``.
_IPV4_RE = (
    r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
    r"([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}"
)
_H = "[0-9A-Fa-f]{1,4}"
_IPV6_RE = (
    f"(({_H}:){{7}}{_H}|({_H}:){{1,7}}:|({_H}:){{1,6}}:{_H}|({_H}:){{1,5}}(:{_H}){{1,2}}"
    f"|({_H}:){{1,4}}(:{_H}){{1,3}}|({_H}:){{1,3}}(:{_H}){{1,4}}|({_H}:){{1,2}}(:{_H}){{1,5}}"
    f"|{_H}:(:{_H}){{1,6}}|:((:{_H}){{1,7}}|:))"
)
ACCEPTED_LOGINS_SQL = f"""
WITH recs AS (
  SELECT DISTINCT * FROM login_records
),
checked AS (
  SELECT *,
    TRY_CAST(CASE WHEN regexp_full_match(trim(user_id, ' '), '[+-]?[0-9]+')
                  THEN trim(user_id, ' ') END AS BIGINT) AS uid,
    coalesce(regexp_full_match(login_timestamp,
               '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}')
             AND try_strptime(login_timestamp, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL, false) AS ts_ok,
    coalesce(regexp_full_match(ip_address, '{_IPV4_RE}'), false) AS is4,
    CASE WHEN strpos(ip_address, '%') > 0 THEN split_part(ip_address, '%', 1) ELSE ip_address END AS addr,
    strpos(ip_address, '%') = 0
      OR (length(substr(ip_address, strpos(ip_address, '%') + 1)) > 0
          AND strpos(substr(ip_address, strpos(ip_address, '%') + 1), '%') = 0) AS zone_ok
  FROM recs
),
tails AS (
  SELECT *, regexp_extract(addr, '([^:]*)$', 1) AS last_part FROM checked
),
valid AS (
  SELECT *,
    is4 OR coalesce(strpos(ip_address, ':') > 0 AND zone_ok
      AND (strpos(last_part, '.') = 0 OR regexp_full_match(last_part, '{_IPV4_RE}'))
      AND regexp_full_match(
            CASE WHEN strpos(last_part, '.') > 0
                 THEN substr(addr, 1, length(addr) - length(last_part)) || '0:0'
                 ELSE addr END, '{_IPV6_RE}'), false) AS ip_ok
  FROM tails
),
hexed AS (
  SELECT *, (ip_ok AND NOT is4) AS is6,
    CASE WHEN ip_ok AND NOT is4 AND strpos(last_part, '.') > 0
         THEN substr(addr, 1, length(addr) - length(last_part))
              || printf('%x:%x',
                   TRY_CAST(split_part(last_part, '.', 1) AS BIGINT) * 256 + TRY_CAST(split_part(last_part, '.', 2) AS BIGINT),
                   TRY_CAST(split_part(last_part, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(last_part, '.', 4) AS BIGINT))
         WHEN ip_ok AND NOT is4 THEN addr END AS hexaddr
  FROM valid
),
gapped AS (
  SELECT *, strpos(hexaddr, '::') AS gap FROM hexed
),
expanded AS (
  SELECT *,
    CASE WHEN gap = 0 THEN string_split(hexaddr, ':')
         WHEN gap = 1 THEN CAST([] AS VARCHAR[])
         ELSE string_split(substr(hexaddr, 1, gap - 1), ':') END AS lgroups,
    CASE WHEN gap = 0 OR gap + 1 = length(hexaddr) THEN CAST([] AS VARCHAR[])
         ELSE string_split(substr(hexaddr, gap + 2), ':') END AS rgroups
  FROM gapped
),
numbered AS (
  SELECT *,
    CASE WHEN is6 THEN lower(
      array_to_string(list_transform(lgroups, lambda g: lpad(g, 4, '0')), '')
      || repeat('0000', 8 - len(lgroups) - len(rgroups))
      || array_to_string(list_transform(rgroups, lambda g: lpad(g, 4, '0')), '')) END AS hex32,
    CASE WHEN is4 THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
                     + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
                     + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
                     + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS v4num
  FROM expanded
),
addressed AS (
  SELECT *,
    CASE WHEN is4 THEN 4 WHEN is6 THEN 6 END AS ip_version,
    is6 AND substr(hex32, 1, 16) = '0000000000000000'
        AND substr(hex32, 17, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7') AS below,
    CASE WHEN is4 THEN unhex(printf('%08x', v4num)) WHEN is6 THEN unhex(hex32) END AS ip_bytes,
    CASE WHEN is4 THEN v4num
         WHEN is6 AND substr(hex32, 1, 16) = '0000000000000000'
              AND substr(hex32, 17, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7')
         THEN CAST('0x' || substr(hex32, 25, 8) AS BIGINT) END AS ip_num
  FROM numbered
),
logins AS (
  SELECT record_index, uid AS user_id,
    CAST(substr(login_timestamp, 12, 2) AS INTEGER) AS login_hour,
    CAST(strptime(login_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS login_time,
    CAST(strptime(login_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS login_date,
    ip_address AS ip_text, country,
    CASE WHEN asn BETWEEN -2147483648 AND 2147483647 THEN CAST(asn AS INTEGER) END AS asn,
    user_agent AS user_agent_string, device_type,
    coalesce(login_successful, true) AS login_successful,
    coalesce(is_attack_ip, false) AS is_attack_ip,
    coalesce(CAST(is_account_takeover AS INTEGER), 1) AS is_account_takeover,
    coalesce(split_part(browser_name_version, ' ', 1), 'Other') AS browser_name,
    coalesce(split_part(os_name_version, ' ', 1), 'Other') AS os_name,
    browser_name_version, os_name_version,
    CAST(CASE WHEN ip_num >= 2147483648 THEN ip_num - 4294967296 ELSE ip_num END AS INTEGER) AS ip_int32
  FROM addressed
  WHERE uid IS NOT NULL AND ts_ok AND ip_ok
)
"""
