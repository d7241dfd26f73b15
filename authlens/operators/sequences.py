"""Ordered per-user scans that stay balanced when one user holds a large share of rows.

A window partitioned by user alone puts all of a hot user's logins into one task. Here each
user's timeline is cut into time buckets: window functions run per (user, bucket), and what
crosses a bucket boundary is carried by a second, small window over per-bucket summaries
(at most one row per user and bucket). The result equals the unbucketed scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def last_before(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``key`` that come
    strictly before the row in ``order`` (a total order within the key).

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of the login time).
    """
    key = list(key)
    staged = df.withColumns({"_lb_bucket": bucket, "_lb_value": value})
    in_bucket = Window.partitionBy(*key, "_lb_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    staged = staged.withColumn("_lb_local", F.last("_lb_value", ignorenulls=True).over(in_bucket))
    order_key = F.struct(*[F.col(c) for c in order])
    # One summary row per (key, bucket), taken from the already partitioned frame; rows
    # without a value do not compete (their ordering key is null).
    summary = staged.groupBy(*key, "_lb_bucket").agg(
        F.max_by("_lb_value", F.when(F.col("_lb_value").isNotNull(), order_key)).alias("_lb_last")
    )
    earlier = Window.partitionBy(*key).orderBy("_lb_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = summary.withColumn("_lb_carry", F.last("_lb_last", ignorenulls=True).over(earlier))
    joined = staged.join(carried.select(*key, "_lb_bucket", "_lb_carry"), [*key, "_lb_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lb_local"), F.col("_lb_carry"))).drop(
        "_lb_bucket", "_lb_value", "_lb_local", "_lb_carry"
    )


def first_occurrences(
    df: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """For each (key, values) combination: the row where it first occurs, and how many
    distinct combinations the key had before it (``earlier_distinct``).

    The first occurrence is a partial ``min`` (combined map-side); the count of earlier
    combinations is a window over the per-key combinations, not over the rows.
    """
    key = list(key)
    pos = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(*key, *values).agg(F.min(pos).alias("_first"))
    w = Window.partitionBy(*key).orderBy("_first")
    return firsts.withColumn("earlier_distinct", (F.row_number().over(w) - 1).cast("int"))


def prefix_sums_before(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Replace each weight column ``w`` with ``w_before``: the sum of ``w`` over rows of the
    same ``key`` strictly before the row in ``order`` (``bucket`` non-decreasing in order).

    Sums run per (key, bucket); earlier buckets contribute their totals through a running
    sum over the per-bucket summary, so a hot key is spread over its buckets.
    """
    key = list(key)
    staged = df.withColumn("_ps_bucket", bucket)
    in_bucket = Window.partitionBy(*key, "_ps_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for w in weights:
        staged = staged.withColumn(f"_ps_local_{w}", F.coalesce(F.sum(w).over(in_bucket), F.lit(0)))
    totals = staged.groupBy(*key, "_ps_bucket").agg(*[F.sum(w).alias(f"_ps_tot_{w}") for w in weights])
    earlier = Window.partitionBy(*key).orderBy("_ps_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *key,
        "_ps_bucket",
        *[F.coalesce(F.sum(f"_ps_tot_{w}").over(earlier), F.lit(0)).alias(f"_ps_carry_{w}") for w in weights],
    )
    joined = staged.join(carried, [*key, "_ps_bucket"])
    out = joined.select(
        *[c for c in df.columns if c not in weights],
        *[(F.col(f"_ps_local_{w}") + F.col(f"_ps_carry_{w}")).alias(f"{w}_before") for w in weights],
    )
    return out


def neighbour_times(
    df: DataFrame, key: Sequence[str], time: str, tiebreak: str, bucket: Column
) -> DataFrame:
    """Add ``_prev_time`` and ``_next_time``: login times of the previous and next row of
    the same ``key`` in (``time``, ``tiebreak``) order (``bucket`` non-decreasing in time).

    lag/lead run per (key, bucket); the first and last row of a bucket take the neighbouring
    buckets' extreme times from a per-bucket summary.
    """
    key = list(key)
    staged = df.withColumn("_nb_bucket", bucket)
    w = Window.partitionBy(*key, "_nb_bucket").orderBy(time, tiebreak)
    staged = staged.withColumns({"_nb_lag": F.lag(time).over(w), "_nb_lead": F.lead(time).over(w)})
    summary = staged.groupBy(*key, "_nb_bucket").agg(
        F.min(time).alias("_nb_min"), F.max(time).alias("_nb_max")
    )
    wb = Window.partitionBy(*key).orderBy("_nb_bucket")
    summary = summary.select(
        *key,
        "_nb_bucket",
        F.lag("_nb_max").over(wb).alias("_nb_before"),
        F.lead("_nb_min").over(wb).alias("_nb_after"),
    )
    joined = staged.join(summary, [*key, "_nb_bucket"])
    return joined.withColumns(
        {
            "_prev_time": F.coalesce(F.col("_nb_lag"), F.col("_nb_before")),
            "_next_time": F.coalesce(F.col("_nb_lead"), F.col("_nb_after")),
        }
    ).drop("_nb_bucket", "_nb_lag", "_nb_lead", "_nb_before", "_nb_after")
