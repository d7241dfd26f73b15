"""Approximate nearest neighbours by cosine, with a neighbour graph built by NN-descent.

Vectors that are equal are one node, so a vector with very many copies costs no more than any other.
Nodes first get neighbours from blocks of nodes that lie close together in random projections. Then
each round of NN-descent joins every node's neighbours with each other, as a neighbour of a neighbour
is likely to be a neighbour, and keeps the nearest, until few neighbours are new.

The nodes are dealt into shards that fit a task, and only nodes of one shard are ever neighbours, so a task
can walk a shard's whole graph. Of the best nodes that a query has found, it keeps visiting the neighbours
until none of them is new. It then widens its beam, the number of nodes it keeps, until that finds nothing
nearer. The best of all shards, by the exact cosine, are the result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.llm.text import read
from authlens.operators.lookup import looked_up
from authlens.session import checkpoint_root

# Ship this module's functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1024  # nodes that are compared with each other at the start
STEP = 2.0**-12  # cosines that differ by less count as equal in the graph
MARGIN = 1e-5  # more than single precision can be wrong by
SHARD_NODES = 1 << 16
SHARD_BYTES = 1 << 28  # of a shard's vectors in double precision
TOGETHER = 64  # queries that walk a graph at the same time
ENTRIES = 1024  # nodes that a walk chooses its first ones from
STRIDE = 8  # nodes that a query visits in a step
EDGE = "node long, other long, near float"


@dataclass
class VectorIndex:
    """``nodes``: each distinct vector (``node``, ``embedding``), the smallest ``ids`` that have it, and the
    ``others`` it is linked to. ``shards``: the number of parts; a node's part follows from its number."""

    nodes: DataFrame
    shards: int


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


@F.pandas_udf(T.BinaryType())
def packed(vectors: pd.Series) -> pd.Series:
    """Unit vectors in half precision."""
    units = (np.asarray(v, dtype=np.float64) for v in vectors)
    return pd.Series([(v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())).astype("<f2").tobytes() for v in units])


def matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<f2").reshape(len(vectors), -1).astype(np.float32)


def as_edges(nodes: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(others, pa.int64()), pa.array(near, pa.float32())], ["node", "other", "near"]
    )


def block_edges(degree: int):
    """The nearest nodes of each node among ``BLOCK`` consecutive ones. Chance decides among equals, as a
    large group of them would fall apart if all had the same neighbours."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units, chance = np.zeros(0, dtype=np.int64), [], np.random.default_rng(degree)

        def edges(first: int, last: int) -> pa.RecordBatch:
            own, vectors = ids[first:last], matrix(units[first:last])
            near = vectors @ vectors.T
            np.fill_diagonal(near, -np.inf)
            k = min(degree, len(own) - 1)
            best = np.argpartition(chance.random(near.shape, dtype=np.float32) * STEP - near, k - 1, axis=1)[:, :k] if k else np.zeros((len(own), 0), dtype=np.int64)
            return as_edges(np.repeat(own, k), own[best.ravel()], np.take_along_axis(near, best, 1).ravel())

        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            units += batch.column(1).to_pylist()
            while len(ids) >= 3 * BLOCK:  # the rest must be able to fill a last block
                yield edges(0, BLOCK)
                ids, units = ids[BLOCK:], units[BLOCK:]
        for first in range(0, len(ids), BLOCK):
            yield edges(max(0, min(first, len(ids) - BLOCK)), min(first + BLOCK, len(ids)))

    return connect


def join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of each node (rows ``hub``, ``node``, ``unit``, ``worst``, in order of
    ``hub``) with each other; keep what improves on a node's worst neighbour."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        hubs = table.column(0).to_numpy()
        last = int(np.searchsorted(hubs, hubs[-1])) if len(hubs) else 0
        if last:
            yield from compare(table.slice(0, last))
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield from compare(rest)


def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    hubs, ids, worst = (table.column(i).to_numpy() for i in (0, 1, 3))
    units = matrix(table.column(2).to_pylist())
    starts = np.flatnonzero(np.append(True, hubs[1:] != hubs[:-1]))
    found: list[tuple[np.ndarray, ...]] = []
    for a, b in zip(starts, np.append(starts[1:], len(hubs))):
        near = units[a:b] @ units[a:b].T
        np.fill_diagonal(near, -np.inf)
        i, j = np.nonzero(near > worst[a:b, None])
        found.append((ids[a:b][i], ids[a:b][j], near[i, j]))
    nodes, others, near = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((others, nodes))
    order = order[np.append(True, (np.diff(nodes[order]) != 0) | (np.diff(others[order]) != 0))] if len(order) else order
    yield as_edges(nodes[order], others[order], near[order])


def nearest(edges: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` nearest rows of each ``key``; a hash that differs by key decides among equals."""
    order = [F.floor(F.col("near") / STEP).desc(), F.xxhash64(key, "other"), F.col("other")]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return edges.withColumn("_rank", rank).where(F.col("_rank") <= count).drop("_rank")


def both_ways(edges: DataFrame, degree: int) -> DataFrame:
    """Each node's neighbours, and as many of the nodes that have it as theirs, the nearest first."""
    back = nearest(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "near"), "node", degree)
    return edges.unionByName(back).groupBy("node", "other").agg(F.max("near").alias("near"))


def build_index(
    vectors: DataFrame, spares: int = 6, degree: int = 30, projections: int = 4, settled: float = 0.02, seed: int = 42
) -> VectorIndex:
    """Index ``vectors`` (``vec_id``, ``embedding``).

    Unusable vectors (see ``usable``) take no part; all others must have the same length. For vectors
    that are equal, the ``spares`` smallest ids stand for all: as they are equally near to any query
    and ties go to smaller ids, no other can be among its ``spares - 1`` nearest. Two rows with one
    ``vec_id`` count twice. An empty table gives an empty index.

    NN-descent ends after the first round in which at most the share ``settled`` of all neighbours is new.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")))
    rows = rows.withColumn("node", F.xxhash64("embedding"))
    order = Window.partitionBy("node").orderBy("vec_id")
    members = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= spares).checkpoint()
    units = members.where(F.col("rank") == 1).select("node", "embedding", packed("embedding").alias("unit")).checkpoint()
    held = units.agg(F.count(F.lit(1)).alias("nodes"), F.max(F.size("embedding")).alias("size")).first()
    parts, size = max(1, -(-held.nodes // (8 * BLOCK))), held.size or 1
    shards = max(1, -(-held.nodes // min(SHARD_NODES, max(BLOCK, SHARD_BYTES // (8 * size)))))
    directions, found = np.random.default_rng(seed), []
    for _ in range(projections):
        lines = [F.array(*map(F.lit, directions.normal(size=size).tolist())) for _ in range(5)]
        side = sum((F.when(dot(F.col("embedding"), line) > 0, 1 << i).otherwise(0) for i, line in enumerate(lines[1:])), F.lit(0))
        near = units.select("node", "unit", side.alias("side"), dot(F.col("embedding"), lines[0]).alias("place"))
        order = [shard_of("node", shards), F.col("side"), F.col("place")]
        blocks = near.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("node", "unit")
        found.append(blocks.mapInArrow(block_edges(degree), EDGE))
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    if shards > 1:  # a block may hold the end of one shard and the beginning of the next
        edges = edges.where(shard_of("node", shards) == shard_of("other", shards))
    vectors, units = units.select("node", "embedding"), units.select("node", "unit")
    edges = nearest(edges.groupBy("node", "other").agg(F.max("near").alias("near")), "node", degree).checkpoint()
    settling = True
    while settling:
        worst = edges.groupBy("node").agg(F.min("near").alias("worst"))
        hubs = both_ways(edges, degree).select(F.col("node").alias("hub"), F.col("other").alias("node"))
        joined = hubs.join(units.join(worst, "node"), "node").select("hub", "node", "unit", "worst")
        better = joined.repartition("hub").sortWithinPartitions("hub").mapInArrow(join_neighbours, EDGE)
        edges = edges.withColumn("new", F.lit(False)).unionByName(better.withColumn("new", F.lit(True)))
        edges = edges.groupBy("node", "other").agg(F.max("near").alias("near"), F.min("new").alias("new"))
        edges = nearest(edges, "node", degree).checkpoint()
        settling = edges.agg(F.coalesce(F.count_if("new") > settled * F.count(F.lit(1)), F.lit(False))).first()[0]
        edges = edges.drop("new")
    links = both_ways(edges, degree).groupBy("node").agg(F.collect_list("other").alias("others"))
    ids = members.groupBy("node").agg(F.collect_list("vec_id").alias("ids"))
    nodes = vectors.join(ids, "node").join(links, "node", "left")
    return VectorIndex(nodes.withColumn("others", F.coalesce("others", F.array().cast("array<long>"))).checkpoint(), shards)


def shard_of(node: str, shards: int) -> Column:
    """Nodes are numbered by a hash, so shards are equally large."""
    return F.pmod(F.col(node), F.lit(shards))


class Graph:
    """The graph of one shard: ``vectors``, their ``units`` in single precision, and ``links``, the places of
    each node's neighbours, filled up with the node's own."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, others: list[np.ndarray], ids: list[np.ndarray]) -> None:
        order = np.argsort(nodes)
        self.vectors = vectors[order] / np.abs(vectors[order]).max(axis=1, keepdims=True)
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.units = (self.vectors / self.lengths[:, None]).astype(np.float32)
        self.ids = [ids[i] for i in order]
        counts = np.array([len(others[i]) for i in order])
        self.links = np.repeat(np.arange(len(nodes), dtype=np.int32)[:, None], max(1, counts.max()), axis=1)
        self.links[np.arange(self.links.shape[1]) < counts[:, None]] = np.searchsorted(nodes[order], np.concatenate([others[i] for i in order]))
        self.entries = np.random.default_rng(1).permutation(len(nodes))[:ENTRIES]

    def walk(self, queries: np.ndarray, near: np.ndarray, visited: np.ndarray, beam: int) -> None:
        """Visit the neighbours of each query's ``beam`` nearest nodes until all of those are visited.
        ``near`` holds the cosine of every node that was met, and -9 for the others."""
        rows, beam = np.arange(len(queries))[:, None], min(beam, near.shape[1])
        held = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        last = np.zeros(near.shape, dtype=np.int32)
        while True:
            waiting = np.where(visited[rows, held] | (near[rows, held] < -8), -9, near[rows, held])
            k = min(STRIDE, beam)
            chosen = np.argpartition(-waiting, k - 1, axis=1)[:, :k]
            if not (np.take_along_axis(waiting, chosen, 1) > -9).any():
                return
            # A query without waiting nodes visits others again, which finds nothing new.
            nodes = np.take_along_axis(held, chosen, 1)
            visited[rows, nodes] = True
            met = self.links[nodes].reshape(len(queries), -1)
            places = np.arange(met.shape[1], dtype=np.int32)
            last[rows, met] = places
            new = (near[rows, met] < -8) & (last[rows, met] == places)  # each node once
            i, j = np.nonzero(new)
            found = np.full(met.shape, -9, dtype=np.float32)
            found[i, j] = np.einsum("kd,kd->k", self.units[met[i, j]], queries[i])
            near[i, met[i, j]] = found[i, j]
            both, cosines = np.hstack([held, met]), np.hstack([near[rows, held], found])
            held = np.take_along_axis(both, np.argpartition(-cosines, beam - 1, axis=1)[:, :beam], 1)

    def nearest(self, vectors: np.ndarray, count: int, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``count`` nearest ids found and their exact cosines, ties by smaller id."""
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        queries = (vectors / lengths[:, None]).astype(np.float32)
        near = np.full((len(queries), len(self.units)), -9, dtype=np.float32)
        near[:, self.entries] = queries @ self.units[self.entries].T
        visited = np.zeros(near.shape, dtype=bool)
        top = min(count, near.shape[1])
        open_, before = np.arange(len(queries)), np.full((len(queries), top), -9, dtype=np.float32)
        while len(open_):
            own, seen = near[open_], visited[open_]
            self.walk(queries[open_], own, seen, beam)
            near[open_], visited[open_] = own, seen
            best = -np.sort(np.partition(-own, top - 1, axis=1)[:, :top], axis=1)
            # Nodes that may belong to the nearest must all be within the beam.
            tied = (own >= best[:, -1:] - MARGIN).sum(axis=1) >= beam
            wider = ((best > before[open_] + MARGIN).any(axis=1) | tied) & (beam < near.shape[1])
            before[open_] = best
            open_, beam = open_[wider], 2 * beam
        for vector, length, own, last in zip(vectors, lengths, near, before[:, -1]):
            found = np.flatnonzero(own >= last - MARGIN)
            cosines = (self.vectors[found] * vector).sum(axis=1) / (self.lengths[found] * length)
            ids, cosines = np.concatenate([self.ids[i] for i in found]), np.repeat(cosines, [len(self.ids[i]) for i in found])
            order = np.lexsort((ids, -cosines))[:count]
            yield ids[order], cosines[order]


def lists(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(np.diff(column.offsets.to_numpy()))
    return np.split(values, ends[:-1]) if len(ends) else []


def search_shards(count: int, beam: int):
    """Walk the graph of each ``task`` with its queries. Rows without ``ids`` are queries and follow the
    task's nodes."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, parts, graph = None, [], None
        for batch in batches:
            tasks, asks = batch.column("task").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for first, last in zip([0, *edges], [*edges, len(tasks)]):
                if first == last:
                    continue
                some = batch.slice(first, last - first)
                if tasks[first] != task:
                    task, parts, graph = tasks[first], [], None
                nodes = some.column("node").to_numpy()
                vectors = np.array(lists(some.column("embedding")))
                if not asks[first]:
                    parts.append((nodes, vectors, lists(some.column("others")), lists(some.column("ids"))))
                    continue
                if graph is None and parts:
                    graph = Graph(*(np.concatenate([p[i] for p in parts]) for i in (0, 1)), *(sum((p[i] for p in parts), []) for i in (2, 3)))
                    parts = []
                for at in range(0, len(nodes) if graph else 0, TOGETHER):
                    found = list(graph.nearest(vectors[at : at + TOGETHER], count, beam))
                    own = np.repeat(nodes[at : at + TOGETHER], [len(ids) for ids, _ in found])
                    columns = [own, *(np.concatenate([f[i] for f in found]) for i in (0, 1))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "vec_id", "score"])

    return answer


def search(index: VectorIndex, queries: DataFrame, count: int = 5, beam: int = 128) -> DataFrame:
    """The ``count`` nearest vectors found for each of the vectors in ``queries`` (``vec_id``,
    ``embedding``), without the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of the original
    vectors in double precision. Ties go to the smaller ``vec_id``. With fewer candidates than
    ``count`` there are fewer rows; unusable queries have none. ``beam`` is the width to start with: a
    larger one finds more of the true neighbours and takes longer.
    """
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = asked.where(usable(F.col("embedding"))).withColumn("node", F.xxhash64("embedding"))
    # Few shards are each searched by several tasks, which share the queries.
    lanes = max(1, queries.sparkSession.sparkContext.defaultParallelism // index.shards)
    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    nodes = index.nodes.select("*", lane.alias("lane"))
    nodes = nodes.withColumn("task", shard_of("node", index.shards) * lanes + F.col("lane")).withColumn("asks", F.lit(False)).drop("lane")
    distinct = asked.groupBy("node").agg(F.any_value("embedding").alias("embedding"))
    every = distinct.select("*", F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1))).alias("shard"))
    every = every.withColumn("task", F.col("shard") * lanes + F.pmod(F.xxhash64("node"), F.lit(lanes))).withColumn("asks", F.lit(True)).drop("shard")
    rows = nodes.unionByName(every, allowMissingColumns=True).repartition(index.shards * lanes, "task").sortWithinPartitions("task", "asks")
    # A query is its own nearest, so one more is needed.
    found = rows.mapInArrow(search_shards(count + 1, beam), "node long, vec_id long, score double")
    by_node = Window.partitionBy("node").orderBy(F.col("score").desc(), "vec_id")
    found = found.withColumn("_rank", F.row_number().over(by_node)).where(F.col("_rank") <= count + 1)
    found = found.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("_rank", "vec_id", "score"))).alias("_found"))
    others = F.filter("_found", lambda x: x["vec_id"] != F.col("query_id"))
    answers = looked_up(asked.select("query_id", "node"), "node", "query_id", found).select("query_id", F.slice(others, 1, count).alias("_found"))
    return answers.select("query_id", F.posexplode("_found").alias("_at", "_f")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_f.vec_id", "_f.score"
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read(spark, tables, "embeddings").select("vec_id", "embedding")
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0))
