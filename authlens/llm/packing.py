"""Pack tokenized documents into training sequences of a fixed length: concatenate and cut.

Pass one tokenizes every document and writes the ids with their position in the partition.
Prefix sums over the partitions' token totals turn those positions into global offsets, and pass
two cuts the one long row of ids into windows of ``length``. Windows that lie within a partition
are complete there; the pieces of a window that spans partitions are boundary records, which are
brought together by sequence. No more than one sequence is ever held per group, and only the
very last one can be short.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.llm.text import read
from authlens.session import new_work_dir

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ID_BYTES = 4  # ids are kept as little-endian unsigned 32-bit numbers
# How the byte-level tokenizer splits a text, and the string of its special token, whose id follows the others.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# Pieces of text whose ids a task remembers.
REMEMBERED = 500_000


def text_encoder(ranks: dict[bytes, int], end_id: int) -> Callable[[list[str | None]], list[bytes]]:
    """Encode texts with the byte-level vocabulary ``ranks``, each followed by ``end_id``.

    The split pattern never joins what stands on two sides of a single space, so such parts are
    encoded once and remembered. Texts with white space beside a space, or with signs that can't be
    printed, are encoded whole.
    """
    import tiktoken

    special = {SPECIAL: len(ranks)}
    vocabulary = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    end = np.uint32(end_id).tobytes()

    def encode(text: str) -> bytes:
        ids = vocabulary.encode(text, allowed_special="all") if SPECIAL in text else vocabulary.encode_ordinary(text)
        return array("I", ids).tobytes()

    class Known(dict):
        def __missing__(self, part: str) -> bytes:
            self[part] = ids = encode(" " + part)
            return ids

    known = Known()

    def plain(text: str) -> bool:
        beside = "  " in text or " \n" in text or "\n " in text or text[-1] == " " or text[0] == " "
        return not beside and text.replace("\n", "").isprintable()

    def encoded(texts: list[str | None]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for text in texts:
            if text and plain(text):
                first, *parts = text.split(" ")
                out.append(encode(first) + b"".join(map(known.__getitem__, parts)) + end)
            else:
                out.append(encode(text or "") + end)
        return out

    return encoded


def vocabulary_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def slices(texts: list[str | None], characters: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch so that each slice holds about so many characters, or one longer text."""
    first = total = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > characters:
            yield slice(first, i)
            first, total = i, 0
        total += n
    if first < len(texts):
        yield slice(first, len(texts))


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Each document's ids, and where they begin among its partition's ids (``part``, ``at``)."""
    ranks = vocabulary_ranks(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = text_encoder(ranks, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for some in slices(texts):
                ids = encoder(texts[some])
                starts = at + np.cumsum([0, *(len(x) // ID_BYTES for x in ids)])
                at = int(starts[-1])
                parts = pa.array(np.full(len(ids), part, dtype="int64"))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[some], parts, pa.array(starts[:-1]), pa.array(np.diff(starts)), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "at", "tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, part long, at long, tokens long, ids binary"
    )


def cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut consecutive documents (``doc_id``, global ``first``, ``ids``) at multiples of
    ``length``. A record is what one sequence gets from consecutive documents of a task."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[bytes] = []
        pieces: list[dict] = []
        at = begin = -1  # the global position where the open record ends, and where it began
        done: list[tuple] = []

        def close() -> None:
            if pieces:
                done.append((begin // length, begin % length, b"".join(ids), list(pieces)))
                ids.clear()
                pieces.clear()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["sequence_id", "offset", "ids", "pieces"])

        piece = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(piece)]
        for batch in batches:
            for doc_id, first, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                tokens, start = len(own) // ID_BYTES, 0
                if first != at:
                    close()
                while start < tokens:
                    at = first + start
                    if not pieces:
                        begin = at
                    n = min(tokens - start, length - at % length)
                    ids.append(own[start * ID_BYTES : (start + n) * ID_BYTES])
                    pieces.append(
                        {"doc_id": doc_id, "start": start, "length": n, "doc_tokens": tokens, "offset": at % length}
                    )
                    start, at = start + n, at + n
                    if at % length == 0:
                        close()
                if len(done) >= 4096:
                    yield flush()
        close()
        if done:
            yield flush()

    return windows


def packed_records(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """What each sequence gets from consecutive documents: ``sequence_id``, ``offset``, ``ids``
    and ``pieces``. A sequence whose documents were read by several tasks has several records."""
    spark = docs.sparkSession
    written = new_work_dir(spark, "tokenized") + "/ids"
    tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(written)
    ids = spark.read.parquet(written)
    totals = ids.groupBy("part").agg(F.max(F.col("at") + F.col("tokens")).alias("_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    # One row per task of the first pass, so its size is bounded by the number of tasks.
    placed = ids.join(F.broadcast(offsets), "part").select("doc_id", F.col("_before") + F.col("at"), "ids")
    pieces = "array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"
    return placed.mapInArrow(cut(length), f"sequence_id long, offset long, ids binary, pieces {pieces}")


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of ``length`` token ids from ``docs`` (``doc_id``, ``text``).

    Returns ``sequence_id`` (from 0), ``ids`` (little-endian unsigned 32-bit numbers), ``tokens``
    (their number), ``padded`` (the length to pad to: ``length``, unless ``tokens`` is a power of
    two) and ``pieces``: which part of which document (``doc_id``, ``start``, ``length``,
    ``doc_tokens``) stands at which ``offset``. ``tokenizer`` is the path of a byte-level
    vocabulary's rank file, which only the driver reads.

    A null text counts as empty and gives ``end_id`` alone. Long texts run on over as many
    sequences as they need. Documents with the same ``doc_id``, null included, are packed each
    for itself. An empty table gives no sequences.
    """
    records = packed_records(docs, tokenizer, length, end_id)
    whole = F.octet_length("ids") == length * ID_BYTES
    boundary = records.where(~whole).groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("_parts")
    )
    joined = boundary.select(
        "sequence_id",
        F.aggregate("_parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.flatten("_parts.pieces").alias("pieces"),
    )
    sequences = records.where(whole).select("sequence_id", "ids", "pieces").unionByName(joined)
    tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    padded = F.when(F.bit_count(tokens) == 1, tokens).otherwise(F.lit(length))
    return sequences.select("sequence_id", "ids", tokens.alias("tokens"), padded.alias("padded"), "pieces")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Which part of each document stands where in which sequence, with a checksum of its ids."""
    records = packed_records(read(spark, tables, "documents"), default_tokenizer())

    def checksum(piece: Column) -> Column:
        at, n = (piece["offset"] - F.col("offset")) * ID_BYTES + 1, piece["length"] * ID_BYTES
        return F.crc32(F.substring("ids", at.cast("int"), n.cast("int")))

    summed = F.transform("pieces", lambda piece: F.struct(piece.alias("own"), checksum(piece).alias("crc32")))
    pieces = records.select("sequence_id", F.explode(summed).alias("piece"))
    return pieces.select(
        "piece.own.doc_id", "piece.own.start", "piece.own.length", F.col("piece.crc32").alias("ids_crc32"),
        "piece.own.doc_tokens", "sequence_id", "piece.own.offset",
    )
