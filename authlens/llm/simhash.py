"""Find near-duplicate documents by SimHash fingerprints, with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 * r`` bits have a common variant within ``r`` bits of
both. So every fingerprint emits its variants, and those that meet in one are linked. A group that
meets in a variant is linked through its smallest member; any two of it are within ``2 * r`` bits,
so no pairs are listed, and it can't hold more fingerprints than the ball around the variant does.

All variants of 64 bits would be thousands for each fingerprint, though most meet nobody. Two
fingerprints within four bits differ in at most two bits of one of their halves, so first only the
halves emit their variants within one bit. Whole variants are emitted just where halves met.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.llm.text import read
from authlens.operators.components import connected_components
from authlens.session import checkpoint_root

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HALF = 32
MAX_DISTANCE = 4


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """64-bit SimHash of the whole text as a signed number.

    A-Z count as a-z, words end at ASCII white space, and each run of ``shingle_words`` words,
    repeats included, is hashed with XXH64 (seed 42). A bit is set if more than half of the hashes
    have it. A text with fewer words has one shingle; null and wordless texts have fingerprint 0.
    """

    def fingerprint(texts: pd.Series) -> pd.Series:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), dtype=np.uint64)
        for i, text in enumerate(texts):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words])
            starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
            ends = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
            counts, total = np.zeros(64, dtype=np.int64), len(starts)
            for k in range(0, total, 1 << 16):
                hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])]
                bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                counts += bits.sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * counts > total, bitorder="little").view("<u8")[0]
        return pd.Series(out.view(np.int64))

    return F.pandas_udf(fingerprint, "long")(text.cast("string"))


def ball(bits: int, radius: int) -> Column:
    """All masks of ``bits`` bits with at most ``radius`` set, as an array."""
    places = [c for r in range(radius + 1) for c in combinations(range(bits), r)]
    return F.array(*(F.lit(sum(1 << i for i in c)).cast("long") for c in places))


def meeting_halves(fingerprints: DataFrame) -> DataFrame:
    """Variants within one bit of each half (``side`` 0 or 1) that fingerprints with different
    halves, or several with the same half, have in common: ``fp``, ``side``, ``variant``,
    ``flipped``."""
    half = lambda side: F.shiftrightunsigned("fp", HALF) if side else F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1))
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), half(side).alias("own")) for side in (0, 1))))
    emitted = fingerprints.select("fp", sides.alias("_s")).select("fp", "_s.side", "_s.own", F.explode(ball(HALF, 1)).alias("_mask"))
    emitted = emitted.select("fp", "side", "own", F.col("own").bitwiseXOR(F.col("_mask")).alias("variant"))
    met = emitted.groupBy("side", "variant").agg(
        F.count(F.lit(1)).alias("_n"), F.min("own").alias("_low"), F.max("own").alias("_high")
    )
    # Fingerprints with the same half meet in that half itself, so their other variants add nothing.
    met = met.where((F.col("_n") > 1) & ((F.col("_low") < F.col("_high")) | (F.col("_low") == F.col("variant"))))
    return emitted.join(met.select("side", "variant"), ["side", "variant"]).select(
        "fp", "side", "variant", (F.col("own") != F.col("variant")).alias("flipped")
    )


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (``src``, ``dst``) that connect all of the distinct ``fp`` that differ in at most four
    bits, directly or through others that do."""
    met = meeting_halves(fingerprints)
    rest = F.when(F.col("flipped"), ball(HALF, 1)).otherwise(ball(HALF, 2))
    low = F.lit((1 << HALF) - 1)
    variants = met.select("fp", "side", "variant", F.explode(rest).alias("_mask")).select(
        "fp",
        F.when(
            F.col("side") == 0,
            F.col("fp").bitwiseAND(F.bitwise_not(low)).bitwiseXOR(F.shiftleft("_mask", HALF)).bitwiseOR(F.col("variant")),
        ).otherwise(F.col("fp").bitwiseAND(low).bitwiseXOR(F.col("_mask")).bitwiseOR(F.shiftleft("variant", HALF))).alias("variant"),
    )
    linked = variants.select("fp", F.min("fp").over(Window.partitionBy("variant")).alias("_first"))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("_first"))) <= MAX_DISTANCE
    return linked.where((F.col("fp") != F.col("_first")) & close).distinct().select(
        F.col("fp").alias("src"), F.col("_first").alias("dst")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints differ in at most four bits, directly
    or through other documents.

    Returns a row per document: ``doc_id``, ``text_hash``, ``fp``, ``component_id`` (the smallest
    ``doc_id`` of its group, its own if it has no duplicate; null only if the group has no other) and
    ``chosen``, whether it is the group's first by id and hash. Repeated rows and repeated ids are
    grouped by their texts like any others. Copies share a fingerprint and are compared once, whatever
    their number. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle_words).alias("fp"))
    rows = rows.checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    fingerprints = rows.groupBy("fp").agg(first).checkpoint()
    groups = connected_components(fingerprints.select(F.col("fp").alias("node")), fingerprint_links(fingerprints))
    named = fingerprints.join(groups.withColumnRenamed("node", "fp"), "fp")
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    classes = named.drop("first").join(smallest, "component").select("fp", "first")
    chosen = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return rows.join(classes, "fp").select(
        "doc_id", "text_hash", "fp", F.col("first.doc_id").alias("component_id"), chosen.alias("chosen")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    chosen = near_duplicates(docs, shingle_words).where("chosen").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_hash").alias("_hash")
    )
    own = docs.select(
        F.struct("*").alias("_own"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_hash")
    )
    # Repeated rows match together, so the first of them is taken.
    copy = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))
    kept = own.join(chosen.distinct(), ["_id", "_hash"], "left_semi").withColumn("_copy", copy).where(F.col("_copy") == 1)
    return kept.select("_own.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    found = near_duplicates(read(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
