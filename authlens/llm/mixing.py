"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a reproducible shuffled order, repeated up to
``max_passes`` times. A document's virtual finish time is the number of words its source has
queued up to and including it, divided by the source's weight. Serving all queues in the order
of virtual finish time gives every source words in proportion to its weight; a source that runs
dry leaves its share to the others. The mix is that order, cut where the served words reach the
budget.

The running sums are taken per (source, slice of the shuffled order) and offset by the sums of
the earlier slices, so a source that holds a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.llm.text import free_name, read, word_count

# Slices per source for the running sums.
SLICES = 4096


def source_weights(sources: DataFrame, weights: Sequence[float] | Mapping[str, float]) -> DataFrame:
    """Add ``weight`` to a table with one row per ``source``: by name (0 if not named), or dealt
    in turn in code point order with null last."""
    if isinstance(weights, Mapping):
        named = F.create_map(*(F.lit(x) for name, w in weights.items() for x in (name, float(w))))
        return sources.withColumn("weight", F.coalesce(named[F.col("source")], F.lit(0.0)))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(dealt, F.pmod(turn, F.lit(len(weights))) + 1))


def source_targets(sources: DataFrame, budget_share: float, max_passes: int) -> DataFrame:
    """Add ``target``, the words to take, to a table of sources with ``source_size`` and
    ``weight``.

    The budget is ``budget_share`` of all words, shared by weight. No source gives more than
    ``max_passes`` times its size, and what it can't give is shared again by weight among the
    rest. All of that is one cut in virtual time: a source gives ``weight * cut`` words, or all
    it has if that is less. Among the sources in the order in which they run dry, the cut is set
    by the first that the budget, less what the sources before it gave, doesn't exhaust.
    """
    everywhere = Window.partitionBy()
    order = Window.orderBy("_dry", F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    staged = (
        sources.withColumn("_cap", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_passes))).otherwise(0.0))
        .withColumn("_dry", F.coalesce(F.try_divide("_cap", "weight"), F.lit(0.0)))
        .withColumn("_budget", F.sum("source_size").over(everywhere) * F.lit(float(budget_share)))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        .withColumn("_at", F.try_divide("_left", F.sum("weight").over(later)))
    )
    first = F.min(F.when(F.col("_at") <= F.col("_dry"), F.struct("_dry", "_at"))).over(everywhere)
    served = F.least(F.col("weight") * F.col("_cut"), F.col("_cap"))
    return staged.withColumn("_cut", first["_at"]).select(*sources.columns, F.coalesce(served, "_cap").alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_passes: int = 2,
    seed: int = 42,
    name: str = "mix",
) -> DataFrame:
    """Queue ``docs`` (``doc_id``, ``text``, ``source`` and any others) by source and serve them.

    Adds to every document a struct, called ``name`` (which replaces such a column), with ``size`` (words of its text), ``source_size``,
    ``target`` (words to take from its source), and for each pass through the source the
    document's ``finish`` (virtual finish time) and ``served`` words: all of them, none, or, for
    the one document that its source is serving when the budget runs out, the first few.

    Null and empty texts have size 0 and take no words. A null source is a source. Rows with
    equal ``doc_id`` queue each for itself; equal rows are interchangeable, so the same input
    always gives the same mix. An empty table gives no rows.
    """
    own = F.struct(*docs.columns).alias("_doc")
    # One non-null key for each source, so that sums, windows and joins share one partitioning.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_key")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(
        own, key, order.alias("_order"), F.pmod(order, F.lit(SLICES)).alias("_slice"),
        word_count(F.col("text")).alias("_size"), F.xxhash64("text").alias("_tie"),
    )
    slices = sized.groupBy("_key", "_slice").agg(F.sum("_size").alias("_words"))
    sources = slices.groupBy("_key").agg(F.sum("_words").alias("source_size"))
    sources = sources.withColumn("source", F.when(F.col("_key") != "", F.substring("_key", 2, 1 << 30)))
    targets = source_targets(source_weights(sources, weights), budget_share, max_passes).drop("source")
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_key", "_slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    queue = Window.partitionBy("_key", "_slice").orderBy("_order", "_size", "_tie")
    queued = sized.withColumn("_own", F.sum("_size").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    queued = queued.join(slices.join(targets, "_key"), ["_key", "_slice"])
    # Whole words: the parts of a source's documents add up to its target, rounded down.
    upto = lambda words: F.floor(F.least(words.cast("double"), F.col("target")))
    ends = [F.col("_before") + F.col("_own") + F.lit(p) * F.col("source_size") for p in range(max_passes)]
    mixed = F.struct(
        F.col("_size").alias("size"),
        "source_size",
        "target",
        F.array(*(F.try_divide(end, F.col("weight")) for end in ends)).alias("finish"),
        F.array(*(upto(end) - upto(end - F.col("_size")) for end in ends)).alias("served"),
    )
    return queued.select(*(F.col("_doc")[c].alias(c) for c in docs.columns if c != name), mixed.alias(name))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix as training documents in the columns of ``docs``, range-sorted by virtual finish
    time so that the sources interleave. A document that is taken twice comes twice; the one a
    source is serving when the budget runs out ends there. Documents without words are left out.
    """
    name = free_name(docs, "mix")
    served = free_name(docs, "served")
    passes = F.explode(F.arrays_zip(F.col(name)["finish"].alias("finish"), F.col(name)["served"].alias("served")))
    taken = mix(docs, name=name, **settings).withColumn(served, passes).where(F.col(served)["served"] > 0)
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the space before it
    part = F.array_join(F.slice(words, F.lit(1), F.col(served)["served"].cast("int")), "")
    text = F.when(F.col(served)["served"] < F.col(name)["size"], part).otherwise(F.col("text"))
    order = [F.col(served)["finish"], F.col("doc_id")]
    return taken.withColumn("text", text).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, repeats counted, with its
    source's size and target."""
    mixed = mix(read(spark, tables, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("mix.served", F.lit(0).cast("bigint"), lambda total, words: total + words)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))
