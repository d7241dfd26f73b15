"""Approximate and sampled views of the logins, and reject accounting.

The approximate reports are computed over accepted rows without the deduplicating shuffle
(repeated rows do not change a distinct count), using mergeable sketches that aggregate
partially on each partition (HyperLogLog++ for distinct counts, Misra-Gries summaries for
frequent addresses), and a reproducible hash-ordered systematic sample for stratified
sampling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators.features import feature_columns, rows_where
from authlens.operators.heavy_hitters import frequent_items
from authlens.operators.ordering import rank_within_key
from authlens.plans.features import classified_messages, classified_records
from authlens.schema import ACCEPTED, REASONS
from authlens.session import use_utc
from authlens.sources import tables

# Relative standard deviation for HyperLogLog++ (about 1%; results stay well inside 5%).
DEFAULT_RSD = 0.01


def accepted_rows(records: DataFrame) -> DataFrame:
    """Accepted landed rows (not deduplicated) with features, address text and index."""
    c = classified_records(records)
    return rows_where(
        c,
        F.col("reason").isNull(),
        [F.col("record_index"), *feature_columns(), F.col("ip_address").alias("ip_text")],
    )


def users_by_country_estimate(records: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct users and exact login rows per country."""
    rows = accepted_rows(records)
    return rows.groupBy("country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("logins"),
    )


def approx_distinct_users_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users and exact login rows per country."""
    return users_by_country_estimate(tables.login_records(spark, base))


def ips_per_user_estimate(records: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct addresses and exact login rows per user.

    There are as many sketches as users, so they are of the kind that lists its values while they are
    few and takes its full size only for users with very many.
    """
    rows = accepted_rows(records)
    size = math.ceil(2 * math.log2(1.04 / rsd))
    return rows.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_text", size)).cast("double").alias("ips_estimate"),
        F.count(F.lit(1)).alias("logins"),
    )


def approx_distinct_ips_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct addresses and exact login rows per user."""
    return ips_per_user_estimate(tables.login_records(spark, base))


# Misra-Gries counters per partition: the estimate undercounts by at most N / 4000.
HEAVY_COUNTERS = 3999


def heavy_addresses(records: DataFrame, share: float = 0.001, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Addresses holding at least ``share`` of all accepted login rows, with estimates.

    One pass: Misra-Gries summaries per partition, summed across partitions. With error
    bound e = N / (counters + 1), an address is reported when its estimate reaches
    (share - e / N) * N, so every address with ``share`` of the rows is reported, none below
    ``share - 2e/N``, and each estimate is within e of the true count. The total N is a
    scalar subquery.
    """
    rows = accepted_rows(records).select("ip_text")
    items = frequent_items(rows, "ip_text", counters)
    total = rows.select(F.count(F.lit(1))).scalar()
    threshold = total * F.lit(share - 1.0 / (counters + 1))
    return items.where(F.col("estimate") >= threshold).select(
        F.col("item").alias("ip_address"), F.col("estimate").cast("double").alias("logins_estimate")
    )


def approx_heavy_ips(spark: SparkSession, base: str) -> DataFrame:
    """Addresses with at least 0.1% of all logins."""
    return heavy_addresses(tables.login_records(spark, base))


def _unit_hash(seed: int, col: str) -> F.Column:
    """A reproducible uniform value in [0, 1) from (seed, column)."""
    return F.xxhash64(F.lit(seed), F.col(col)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(
        float(2**63)
    )


def stratified_sample(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible equal-probability sample of distinct accepted logins, drawn within
    each country stratum (null country is a stratum).

    Logins of a stratum are put in a random order (a 64-bit hash of seed and index) and
    taken systematically: with the stratum's own random start ``u``, the login at 0-based position ``r`` is
    taken when ``floor(fraction*(r+1) + u)`` exceeds ``floor(fraction*r + u)``. Every login
    has inclusion probability ``fraction``, and a stratum of ``n`` logins yields
    ``floor(fraction*n)`` or ``ceil(fraction*n)`` rows. Positions are computed per
    (country, hash range), so a large country is spread over many tasks.
    """
    rows = accepted_rows(records).select("record_index", "country", "user_id")
    rows = rows.dropDuplicates(["record_index"]).withColumn("_h", _unit_hash(seed, "record_index"))
    ranked = rank_within_key(rows, ["country"], ["_h", "record_index"], F.floor(F.col("_h") * 1024), "_r")
    start = F.xxhash64(F.lit(seed), F.coalesce(F.concat(F.lit("="), F.col("country")), F.lit(""))).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    r = F.col("_r").cast("double")
    take = F.floor(F.lit(fraction) * (r + 1) + start) > F.floor(F.lit(fraction) * r + start)
    return ranked.where(take).select("record_index", "country", "user_id")


def stratified_login_sample(spark: SparkSession, base: str) -> DataFrame:
    """1% sample of logins drawn within each country, independently of the others."""
    return stratified_sample(tables.login_records(spark, base))


def _reason_counts(classified: DataFrame, key: str, distinct: bool) -> DataFrame:
    reason = F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("reason")
    rows = classified.select(F.col(key), reason)
    if distinct:
        rows = rows.dropDuplicates([key])
    return rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def reject_counts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Accepted and rejected inputs by reason for the topic and the landed dataset.

    Every (source, reason) pair appears, with zero counts included.
    """
    spark = messages.sparkSession
    grid = spark.createDataFrame(
        [(s, r) for s in (tables.LOGIN_MESSAGES, tables.LOGIN_RECORDS) for r in [ACCEPTED, *REASONS]],
        "source string, reason string",
    )
    m = _reason_counts(classified_messages(messages), "offset", False).withColumn(
        "source", F.lit(tables.LOGIN_MESSAGES)
    )
    r = _reason_counts(classified_records(records), "record_index", True).withColumn(
        "source", F.lit(tables.LOGIN_RECORDS)
    )
    counts = m.unionByName(r)
    return grid.join(counts, ["source", "reason"], "left").select(
        "source", "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected inputs by reason for the topic and the landed dataset."""
    use_utc(spark)
    return reject_counts(tables.login_messages(spark, base), tables.login_records(spark, base))
