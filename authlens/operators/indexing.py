"""Category indexes: label -> index by falling frequency, ties by label (code-point order).

Labels are ranked in sorted ranges, so that no task orders all user agents. To apply an index, the
labels that hold a noticeable share of all rows, of which there can only be few, are looked up in a
broadcast table; the others are joined. Works on batch and streaming frames alike; null and unseen
labels get the feature's label count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.ordering import dense_positions


# A label with this share of its feature's rows counts as common: there are at most 1,000 of them.
COMMON_SHARE = 0.001


def fit_index(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Index table (feature, label, frequency, label_index) for ``columns`` (feature name ->
    column of ``df``); nulls are not labels. All labels of a row are counted in one pass."""
    pairs = F.array(
        *(F.struct(F.lit(f).alias("feature"), F.col(c).cast("string").alias("label")) for f, c in columns.items())
    )
    stacked = df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.label")
    counts = stacked.where(F.col("label").isNotNull()).groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    # Binary collation compares UTF-8 bytes, which orders like code points.
    ordered = counts.withColumn("_falling", -F.col("frequency"))
    placed = dense_positions(ordered, ["feature", "_falling", "label"], "_at")
    first = placed.groupBy("feature").agg(F.min("_at").alias("_first"))
    placed = placed.join(F.broadcast(first), "feature")  # one row per feature
    return placed.select("feature", "label", "frequency", (F.col("_at") - F.col("_first")).cast("double").alias("label_index"))


def apply_index(df: DataFrame, index: DataFrame, feature: str, column: str, out: str) -> DataFrame:
    """Add ``out``: the label index of ``column`` for ``feature``; null or unseen labels get
    the number of labels of that feature."""
    own = index.where(F.col("feature") == feature)
    size, rows = (own.select(x).scalar() for x in (F.count(F.lit(1)).cast("double"), F.sum("frequency")))
    is_common = F.col("frequency") >= rows * F.lit(COMMON_SHARE)
    labels = lambda which, name: own.where(which).select(F.col("label").alias(f"_l_{name}"), F.col("label_index").alias(name))
    found = df.join(F.broadcast(labels(is_common, "_common")), F.col(column) == F.col("_l__common"), "left")
    # Rows that are done get a null key, which joins nothing.
    found = found.withColumn("_key", F.when(F.col("_common").isNull(), F.col(column)))
    found = found.join(labels(~is_common, "_rare"), F.col("_key") == F.col("_l__rare"), "left")
    return found.withColumn(out, F.coalesce("_common", "_rare", size)).drop("_common", "_rare", "_l__common", "_l__rare", "_key")
