"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are cut into blocks of ``block`` turns and grouped by their successive block digests:
two conversations are in the same group of a block if they agree in all turns up to its end. What
happens turn by turn is worked out once for each group, and groups are compared turn by turn only
where several follow the same beginning. Copies of a conversation therefore cost one row a block.

Sums over subtrees need no walk through the tree. Every node belongs to its smallest conversation,
so the nodes of a conversation are the end of its path. The sum below a node is what its members own
in all, less what its smallest conversation owns above the node.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.text import let
from authlens.operators.lookup import looked_up
from authlens.operators.ordering import rank_within_key
from authlens.operators.sequences import prefix_sums_before
from authlens.session import checkpoint_root

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "start"  # what stands before the root
ID_TEXT = 1 << 16  # characters of joined ids in a row


class Trie(NamedTuple):
    """``nodes``: one row per distinct opening. ``ends``: the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def digest(text: Column) -> Column:
    """128 bits of SHA-256, as 32 hexadecimal digits."""
    return F.substring(F.sha2(text, 256), 1, 32)


def numbered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``at``, ``said`` (digest of role and text) and ``bytes`` of each turn, numbered
    from 1. Every conversation begins with the root at 0."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        digest(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    # Nulls sort first, so they need the lowest bucket.
    bucket = F.coalesce(F.shiftright("turn", 10), F.lit(-(1 << 62)))
    placed = rank_within_key(said, ["conv_id"], ["turn", "said"], bucket, "at")
    ids = (turns if conversations is None else conversations).select("conv_id").where(F.col("conv_id").isNotNull())
    if conversations is not None:
        ids = ids.unionByName(turns.select("conv_id").where(F.col("conv_id").isNotNull()))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("at"), F.lit("").alias("said"), F.lit(0).cast("long").alias("bytes"))
    return roots.unionByName(placed.select("conv_id", (F.col("at") + 1).alias("at"), "said", "bytes"))


def conversation_blocks(turns: DataFrame, block: int, chunk: int) -> DataFrame:
    """Each conversation's blocks: ``conv_id``, ``depth`` (of the first turn), ``before`` and ``after``
    (digests of all turns up to the block and with it) and ``items`` (the turns).

    ``chunk`` turns at a time are read together. Digests of whole chunks are joined by exclusive or, so
    that a conversation of any length is worked on in parts.
    """
    turn = F.struct("at", "said", "bytes")
    chunks = turns.groupBy("conv_id", F.floor(F.col("at") / chunk).alias("chunk")).agg(F.sort_array(F.collect_list(turn)).alias("items"))
    full = F.size("items") == chunk
    long = chunks.where(full | (F.col("chunk") > 0)).select("conv_id", "chunk", full.alias("full"), digest(F.array_join("items.said", "")).alias("said"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk")
    lanes = [F.hex(F.bit_xor(F.xxhash64(F.lit(lane), "chunk", "said")).over(earlier)) for lane in (1, 2)]
    bounds = long.withColumn("_end", F.concat_ws("-", *lanes))
    bounds = bounds.select("conv_id", "chunk", F.lag("_end").over(earlier).alias("_start"), F.when(F.col("full"), F.col("_end")).alias("_end"))
    placed = chunks.join(bounds, ["conv_id", "chunk"], "left")
    parts = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("items") - 1) / block).cast("int")),
        lambda i: F.slice("items", i * block + 1, F.lit(block)),
    )
    placed = placed.select("conv_id", "_end", F.coalesce("_start", F.lit(START)).alias("_start"), parts.alias("_parts"))
    keys = F.aggregate(
        "_parts",
        F.array("_start"),
        lambda done, part: F.array_append(done, digest(F.concat(F.element_at(done, -1), F.array_join(part["said"], "")))),
    )
    placed = placed.withColumn("_keys", keys).select("*", F.posexplode("_parts").alias("_i", "items"))
    last = F.col("_i") == F.size("_parts") - 1
    return placed.select(
        "conv_id",
        F.col("items")[0]["at"].alias("depth"),
        F.get("_keys", F.col("_i")).alias("before"),
        F.when(last & F.col("_end").isNotNull(), F.col("_end")).otherwise(F.get("_keys", F.col("_i") + 1)).alias("after"),
        "items",
    )


def block_groups(blocks: DataFrame) -> DataFrame:
    """Conversations that agree up to the end of a block, as one row: ``n_convs``, ``conv_id`` (the
    smallest), the ``nodes`` in the block, and whether it is ``forked``: others follow the same beginning."""
    groups = blocks.groupBy("after").agg(
        F.any_value("before").alias("before"), F.any_value("items").alias("items"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
    )
    # Turn i of a block is known by the digest of all turns up to it.
    names = F.transform(
        F.sequence(F.lit(0), F.size("items")),
        lambda i: F.when(i == 0, F.col("before")).when(i == F.size("items"), F.col("after"))
        .otherwise(digest(F.concat("before", F.array_join(F.slice("items.said", F.lit(1), i), "")))),
    )
    nodes = let(names, lambda name: F.transform("items", lambda item, i: F.struct(
        F.get(name, i + 1).alias("node"), F.get(name, i).alias("parent"), item["at"].alias("depth"), item["bytes"].alias("bytes"))))
    groups = groups.select("after", "before", "n_convs", "conv_id", nodes.alias("nodes"))
    forks = groups.groupBy("before").agg((F.min("after") != F.max("after")).alias("forked"))
    return looked_up(groups, "before", "after", forks.where("forked")).withColumn("forked", F.col("forked").isNotNull())


def by_node(groups: DataFrame, measures: dict[str, Column], *own: str) -> DataFrame:
    """Each node's ``measures`` over its groups, with its ``own`` columns. Only nodes in forked blocks
    have several groups."""
    inner = groups.select("forked", *measures, F.inline("nodes"))
    alone = inner.where(~F.col("forked")).select("node", *own, *measures)
    shared = inner.where("forked").groupBy("node").agg(*[F.any_value(c).alias(c) for c in own], *[m.alias(c) for c, m in measures.items()])
    return alone.unionByName(shared)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 16, chunk: int = 1024) -> Trie:
    """The trie of all openings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Nodes: ``node`` and ``parent`` (digests; null above the root), ``depth`` (turns from the start),
    ``conv_id`` (the smallest conversation that begins so), ``parent_conv_id``, ``n_convs``,
    ``n_children``, and over the subtree ``n_leaves`` (nodes without children) and ``saved_bytes``: the
    UTF-8 bytes of text that need not be read again if each shared turn is read once.

    Turns are ordered by ``turn``, null first, and equal ones by their content; a null role or text
    counts as empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ones (``conv_id``) that have no turns and end at the root. A
    repeated row is a repeated turn. Other columns are ignored. Without any conversation there are no
    nodes. ``chunk`` must be a multiple of ``block``.
    """
    checkpoint_root(turns.sparkSession)
    blocks = conversation_blocks(numbered_turns(turns, conversations), block, chunk).checkpoint()
    groups = block_groups(blocks).checkpoint()
    nodes = by_node(groups, {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}, "parent", "depth", "bytes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("_saved", (F.col("n_convs") - 1) * F.col("bytes")).drop("bytes").checkpoint()

    owned = nodes.groupBy("conv_id").agg(F.sum("_saved").alias("_owned"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    members = looked_up(blocks.select("conv_id", "after"), "conv_id", "after", owned)
    sums = {"_owned": F.sum("_owned"), "n_leaves": F.sum("n_leaves")}
    below = members.groupBy("after").agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()])
    below = by_node(groups.select("after", "forked", "nodes").join(below, "after"), sums)
    above = prefix_sums_before(nodes, ["conv_id"], ["depth"], ["_saved"], F.shiftright("depth", 10))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = looked_up(above.join(below, "node"), "parent", "node", parents)
    return Trie(
        found.select(
            "node", F.when(F.col("depth") > 0, F.col("parent")).alias("parent"), "depth", "conv_id", "parent_conv_id",
            "n_convs", "n_children", "n_leaves", (F.col("_owned") - F.col("_saved_before")).alias("saved_bytes"),
        ),
        blocks.groupBy("conv_id").agg(F.max_by("after", "depth").alias("node")),
    )


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring ids of a group to texts of about ``ID_TEXT`` characters."""
    group, first, ids, size, done = None, None, [], 0, []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*done), (pa.string(), pa.int64(), pa.string()))]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, ["node", "first", "ids"])

    for batch in batches:
        for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (node != group or size > ID_TEXT):
                done.append((group, first, ",".join(ids)))
                ids, size = [], 0
            if not ids:
                group, first = node, conv_id
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        if len(done) > 1000:
            yield flush()
    if ids:
        done.append((group, first, ",".join(ids)))
    if done:
        yield flush()


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's texts in order, joined by commas."""
    group, state, done = None, None, []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(x, pa.string()) for x in zip(*done)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, ["node", "ids_sha256"])

    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if state is not None and node == group:
                state.update(b",")
            else:
                if state is not None:
                    done.append((group, state.hexdigest()))
                group, state = node, hashlib.sha256()
            state.update(ids.encode())
        if len(done) > 10_000:
            yield flush()
    if state is not None:
        done.append((group, state.hexdigest()))
    if done:
        yield flush()


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` of each ``node``, as ascending decimal numbers joined by commas.

    Ids are sorted and joined over many tasks, and only the joined texts of a node come together, one
    after the other. No task holds the ids of a large node at once.
    """
    ids = members.select("node", F.col("conv_id").cast("long"))
    texts = ids.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(joined_ids, "node string, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(hashed_ids, "node string, ids_sha256 string")
