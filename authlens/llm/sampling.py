"""A bounded, reproducible sample of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket(doc_id: Column, buckets: int) -> Column:
    """Assign a document to one of ``buckets`` by the CRC-32 of its id as text; null for null."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """Texts and labels of at most ``rows`` documents, those whose ids have the smallest hashes.

    ``labels`` has ``doc_id`` and ``label``. Only ids and labels are sorted; their number, and so
    the size of what is broadcast to fetch the texts, is bounded by ``rows``.
    """
    known = labels.select("doc_id", "label").where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def sample_by_label(docs: DataFrame, labels: DataFrame, rows: int, seed: int = 42) -> DataFrame:
    """Like ``labelled_sample``, but with at most ``rows`` documents of each label, so that a rare
    label keeps its documents however many others there are.

    The hash order is cut into slices. Only the slice in which a label reaches ``rows`` is sorted.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.select("doc_id", "label").where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    known = known.withColumn("_order", order).withColumn("_slice", F.shiftright("_order", 52))
    earlier = Window.partitionBy("label").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = known.groupBy("label", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    slices = slices.select("label", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("label", "_slice").orderBy("_order", "doc_id"))
    chosen = known.join(slices.where(F.col("_before") < rows), ["label", "_slice"]).withColumn("_rank", rank)
    chosen = chosen.where(F.col("_before") + F.col("_rank") <= rows).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
