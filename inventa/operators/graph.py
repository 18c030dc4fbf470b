"""Connected components of an undirected graph held in DataFrames.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Both steps rewire edges towards
smaller node ids without changing which nodes are connected:

* large-star: every node links each *larger* neighbour to the smallest node
  of its closed neighbourhood;
* small-star: every node links itself and each *smaller* neighbour to the
  smallest of them.

The edge set shrinks into one star per component, centred on the
component's smallest node, in O(log n) rounds whatever the diameter.  Each
step is a ``min`` aggregate (combined map-side, so a node with many edges
never gathers them in one task) joined back to the edges.  Each round's
edges are checkpointed to the shared checkpoint folder: lineage stays short,
the stopping test reads the checkpoint, and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.config import shared_dir


def _both_ways(pairs: DataFrame) -> DataFrame:
    flipped = pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return pairs.unionByName(flipped).where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(out)


def _small_star(e: DataFrame) -> DataFrame:
    smaller = e.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    leaves = smaller.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _both_ways(leaves.unionByName(low.select("u", F.col("m").alias("v"))))


def _is_stars(e: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node.

    That holds exactly when no node has a smaller neighbour together with a
    larger one, or with a second neighbour.
    """
    shape = e.groupBy("u").agg(
        (F.min("v") < F.col("u")).alias("has_smaller"),
        (F.max("v") > F.col("u")).alias("has_larger"),
        F.count("*").alias("degree"),
    )
    return shape.where(F.col("has_smaller") & (F.col("has_larger") | (F.col("degree") > 1))).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, group_id``: the smallest node id (as text) of each node's component.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b``.  Edges that
    touch a node outside ``nodes`` are ignored; isolated nodes are their own
    group.
    """
    shared_dir(nodes.sparkSession)
    v = nodes.select("node").where(F.col("node").isNotNull()).distinct().checkpoint()
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    pairs = pairs.join(v.withColumnRenamed("node", "u"), "u", "left_semi").join(v.withColumnRenamed("node", "v"), "v", "left_semi")
    e = _both_ways(pairs).checkpoint()
    for _ in range(max_rounds):
        if _is_stars(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        if not _is_stars(e):
            raise RuntimeError(f"groups not settled after {max_rounds} rounds")
    centre = e.where(F.col("v") < F.col("u")).select(F.col("u").alias("node"), F.col("v").alias("group_id"))
    return v.join(centre, "node", "left").select("node", F.coalesce("group_id", "node").alias("group_id"))
