"""Dense 0-based positions and arrival ranks without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from authlens.session import checkpoint_root


def dense_positions(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the ``order`` of some columns.

    Rows are sorted into ranges, one per task, and numbered there; the row counts of the earlier
    ranges are added. Only those counts, one per task, are ever in one place. The sorted rows are
    checkpointed, so that a task that runs again can't move any position.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = sorted_rows.withColumn("_dp_id", F.monotonically_increasing_id()).checkpoint()
    # That id holds the number of the partition, then that of the row in 33 bits.
    part, place = F.shiftright("_dp_id", 33), F.col("_dp_id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = rows.groupBy(part.alias("_dp_part")).agg(F.count(F.lit(1)).alias("_dp_n"))
    earlier = Window.orderBy("_dp_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_dp_part", F.coalesce(F.sum("_dp_n").over(earlier), F.lit(0)).alias("_dp_start"))
    placed = rows.withColumn("_dp_part", part).join(F.broadcast(starts), "_dp_part")
    return placed.withColumn(out, F.col("_dp_start") + place).drop("_dp_part", "_dp_start", "_dp_id")


def ranked_once(df: DataFrame, key: str, out: str) -> DataFrame:
    """One row for each value of the integer column ``key``, in its order, with its 0-based rank.

    The values are cut into ranges of about the same size. Only the values themselves are read to count
    those of each range; whole rows are moved once, to their range, and numbered there.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    # Ranges need not be exact, but each value must fall into the same one in every run.
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol=key, outputCol="_ro_range").transform(df)
    rows = rows.withColumn("_ro_range", F.col("_ro_range").cast("int"))
    counts = rows.select("_ro_range", key).distinct().groupBy("_ro_range").agg(F.count(F.lit(1)).alias("_ro_n"))
    earlier = Window.orderBy("_ro_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_ro_range", F.coalesce(F.sum("_ro_n").over(earlier), F.lit(0)).alias("_ro_start"))
    once = rows.repartitionByRange("_ro_range").dropDuplicates(["_ro_range", key])
    place = F.row_number().over(Window.partitionBy("_ro_range").orderBy(key)) - 1
    placed = once.withColumn("_ro_place", place).join(F.broadcast(starts), "_ro_range")
    return placed.withColumn(out, F.col("_ro_start") + F.col("_ro_place")).drop("_ro_range", "_ro_place", "_ro_start")


def rank_within_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: 0-based position of each row among rows of the same ``key`` in
    ``order``; ``bucket`` must be non-decreasing in ``order``.

    A hot key is split by bucket: rows are numbered per (key, bucket) and offset by the row
    counts of the key's earlier buckets.
    """
    key = list(key)
    staged = df.withColumn("_rk_bucket", bucket)
    counts = staged.groupBy(*key, "_rk_bucket").agg(F.count(F.lit(1)).alias("_rk_n"))
    earlier = Window.partitionBy(*key).orderBy("_rk_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base = counts.withColumn("_rk_base", F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0))).drop("_rk_n")
    local = staged.withColumn(
        "_rk_local",
        F.row_number().over(Window.partitionBy(*key, "_rk_bucket").orderBy(*order)) - 1,
    )
    return local.join(base, [*key, "_rk_bucket"]).withColumn(
        out, (F.col("_rk_base") + F.col("_rk_local")).cast("bigint")
    ).drop("_rk_bucket", "_rk_base", "_rk_local")


# A key with this share of all rows counts as common: there are at most 1,000 of them.
COMMON_SHARE = 0.001
# Rows of one key that any task can hold.
ROWS_OF_A_TASK = 10_000


def common_keys(df: DataFrame, key: str, fits: int = ROWS_OF_A_TASK) -> DataFrame:
    """The values of ``key`` with more than ``fits`` rows and a noticeable share of all rows, of which
    there can only be few."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_ck_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_ck_n") > F.greatest(total * F.lit(COMMON_SHARE), F.lit(fits))).select(key)
