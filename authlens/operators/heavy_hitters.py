"""Frequent items with mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012).

Each partition keeps at most ``k`` counters: counts of each Arrow batch are added to the
summary, and whenever it holds more than ``k`` items every counter is lowered by the
(k+1)-th largest and non-positive ones are dropped. A partition of ``n`` rows then
undercounts any item by at most ``n / (k + 1)``. Summaries are added across partitions with
one small aggregation (at most ``k`` rows per partition are shuffled), so the merged
estimate undercounts by at most ``N / (k + 1)`` and every item above that share is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summaries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        if len(summary):
            yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})

    return summarize


def frequent_items(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Items of the non-null string ``column`` with estimated counts (``estimate``), each
    at most ``N / (counters + 1)`` below the true count; items missing from the result
    have true count at most that bound."""
    rows = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull())
    parts = rows.mapInPandas(_summaries(column, counters), "item string, count long")
    return parts.groupBy("item").agg(F.sum("count").alias("estimate"))
