"""Operators against brute force on small frames built here (odd rows included)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from authlens.operators.components import connected_components
from authlens.operators.ordering import dense_positions, rank_within_key, ranked_once
from authlens.operators.sequences import first_occurrences, last_before


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges += [(0, i) for i in range(40, 50)]  # a star: one hub linked to many nodes
    n_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    e_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)


def test_last_before_crosses_buckets(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), i, rng.randrange(40), rng.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, pos int, t int, flag boolean")
    out = last_before(
        df, ["k"], ["t", "pos"], F.when(F.col("flag"), F.col("pos")), "prev", F.floor(F.col("t") / 7)
    )
    got = {r.pos: r.prev for r in out.collect()}
    for k, pos, t, _ in rows:
        earlier = sorted((tt, pp) for kk, pp, tt, ff in rows if kk == k and ff and (tt, pp) < (t, pos))
        assert got[pos] == (earlier[-1][1] if earlier else None)


def test_first_occurrences_counts_earlier_values(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (1, 4, "c"), (2, 1, None), (2, 2, "a")]
    df = spark.createDataFrame(rows, "u int, t int, v string")
    got = {
        (r.u, r.v, r._first.t, r.earlier_distinct)
        for r in first_occurrences(df, ["u"], ["v"], ["t"]).collect()
    }
    assert got == {(1, "a", 1, 0), (1, "b", 2, 1), (1, "c", 4, 2), (2, None, 1, 0), (2, "a", 2, 1)}


def test_dense_positions_and_ranks(spark):
    rng = random.Random(9)
    values = rng.sample(range(10**6), 500)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.pos for r in dense_positions(df, ["v"], "pos").collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}
    keyed = spark.createDataFrame([(v % 3, v) for v in values], "k long, v long")
    ranked = rank_within_key(keyed, ["k"], ["v"], F.floor(F.col("v") / 5000), "r").collect()
    for k in range(3):
        ordered = sorted(v for v in values if v % 3 == k)
        assert {r.v: r.r for r in ranked if r.k == k} == {v: i for i, v in enumerate(ordered)}


def test_frequent_items_bounds(spark):
    from authlens.operators.heavy_hitters import frequent_items

    rng = random.Random(11)
    # Made-up skewed stream: a few hot items and a long tail.
    items = [f"hot{i}" for i in range(5) for _ in range(300 * (i + 1))]
    items += [f"tail{rng.randrange(5000)}" for _ in range(20000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "v string").repartition(6)
    k = 99
    got = {r.item: r.estimate for r in frequent_items(df, "v", k).collect()}
    n = len(items)
    truth = {}
    for x in items:
        truth[x] = truth.get(x, 0) + 1
    for x, c in truth.items():
        est = got.get(x, 0)
        assert c - n / (k + 1) <= est <= c


def test_ranked_once_moves_whole_rows_once(spark):
    values = [5, -3, 5, 2**60, 2**60 + 1, 0, 0, *range(100, 400)]
    df = spark.createDataFrame([(v, f"text {v}") for v in values], "v long, t string")
    found = ranked_once(df, "v", "rank")
    wide = found._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert wide.count("Exchange ") == 1
    assert sorted((r["rank"], r.v, r.t) for r in found.collect()) == [(i, v, f"text {v}") for i, v in enumerate(sorted(set(values)))]
    assert ranked_once(df.limit(0), "v", "rank").count() == 0
