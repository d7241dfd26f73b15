"""Connected components with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).

Each round is a few joins and aggregations over the edge list; a high-degree node (an
address shared by many users) is handled by aggregation, never by emitting all pairs.
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood id."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    m = m.select("src", F.least(F.col("m"), F.col("src")).alias("m"))
    larger = both.where(F.col("dst") > F.col("src"))
    return larger.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    directed = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    m = directed.groupBy("src").agg(F.min("dst").alias("m"))
    out = directed.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return out.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (column ``node``) and undirected ``edges`` (``src``, ``dst``) -> (node,
    component) with component = the smallest node id in the component. Runs until the edges no
    longer change."""
    checkpoint_root(nodes.sparkSession)
    e = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    e = e.checkpoint()
    previous = None
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        # A full round that leaves the edge set unchanged is the fixed point (every node
        # linked only to its component's smallest id). Compare the edge count and the XOR of
        # two independent 64-bit hashes of the edges.
        signature = tuple(
            e.agg(
                F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.hash("dst", "src"))
            ).first()
        )
        if signature == previous:
            break
        previous = signature
    labels = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
