"""How often a random walk over a graph visits each node (PageRank).

A walker follows one of the links of its node, all equally likely, but now and then, and always at a
node without links, jumps to any node.  The jumps reach all nodes alike, so up to one common factor the
visits ``x`` solve ``x = 1 + follow * (visits that arrive over links)``, one equation per node.

Nodes with a single link in or out are first put into the equations of their neighbours, which adds no
links.  What remains is solved by repeated substitution, in which a node's way back to itself is
solved at once.  It stops when every equation holds within a fraction ``tolerance`` of its constant; as
nothing in these equations is negative, every result is then right within that fraction too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventa.config import shared_dir
from inventa.operators.relational import own_shuffle


def _arriving(links: DataFrame, visits: DataFrame, value: str) -> DataFrame:
    """``node, got``: what reaches each node over links from ``visits``."""
    return links.join(visits.select(F.col("node").alias("u"), F.col(value).alias("_x")), "u").groupBy(F.col("v").alias("node")).agg(
        F.sum(F.col("p") * F.col("_x")).alias("got")
    )


def _added(nodes: DataFrame, got: DataFrame, name: str) -> DataFrame:
    return nodes.join(got, "node", "left").select("node", (F.col("base") + F.coalesce("got", F.lit(0.0))).alias(name))


def _bypass(nodes: DataFrame, links: DataFrame, among: Column) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Takes nodes with one link in or out away from ``nodes`` and joins their links.

    ``among`` selects nodes of which no two are linked.  Returns the nodes and links that stay, the nodes
    taken away, and the links that led to them.
    """
    degree = lambda side, name: links.groupBy(F.col(side).alias("node")).agg(F.count("*").alias(name))
    counted = nodes.where(among).join(degree("v", "ins"), "node", "left").join(degree("u", "outs"), "node", "left")
    gone = own_shuffle(counted.where("ins is null or outs is null or ins = 1 or outs = 1").select("node", "base"))
    mark = lambda side: gone.select(F.col("node").alias(side), F.lit(True).alias(f"{side}_gone"))
    marked = links.join(mark("u"), "u", "left").join(mark("v"), "v", "left").checkpoint()

    entering, leaving = marked.where("v_gone").select("u", "v", "p"), marked.where("u_gone").select("u", "v", "p")
    through = entering.withColumnRenamed("v", "mid").join(leaving.select(F.col("u").alias("mid"), "v", F.col("p").alias("q")), "mid")
    rest = marked.where("u_gone is null and v_gone is null").select("u", "v", "p")
    joined = rest.unionByName(through.select("u", "v", (F.col("p") * F.col("q")).alias("p"))).groupBy("u", "v").agg(F.sum("p").alias("p"))
    kept = _added(nodes.join(gone, "node", "left_anti"), _arriving(leaving, gone, "base"), "base")
    return kept.checkpoint(), joined.checkpoint(), gone, entering


def walk_scores(nodes: DataFrame, links: DataFrame, bypass: list[Column], follow: float = 0.85, tolerance: float = 1e-10, max_checks: int = 100) -> DataFrame:
    """``node, score``: the long-run share of steps at each node times the number of nodes.

    ``nodes`` has distinct ``node`` values, ``links`` distinct pairs ``u, v`` of them.  Each condition in ``bypass``
    selects nodes of which no two are linked, to be shortened away where that adds no links.  An empty
    graph gives no rows.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select("node", F.lit(1.0).alias("base")).checkpoint()
    outs = own_shuffle(links.groupBy("u").agg((follow / F.count("*")).alias("p")))
    links = links.join(outs, "u").select("u", "v", "p").checkpoint()
    taken = []
    for among in bypass:
        nodes, links, gone, entering = _bypass(nodes, links, among)
        taken.append((gone, entering))

    loops = links.where("u = v").select(F.col("u").alias("node"), F.col("p").alias("loop"))
    others = links.where("u <> v")
    state = nodes.join(loops, "node", "left").select("node", "base", (1 - F.coalesce("loop", F.lit(0.0))).alias("rest"))
    state = state.withColumn("x", F.col("base") / F.col("rest")).checkpoint()
    for _ in range(max_checks):
        for _ in range(3):  # substitutions between two looks at the error
            better = (F.col("base") + F.coalesce("got", F.lit(0.0))) / F.col("rest")
            state = state.withColumnRenamed("x", "was").drop("before").join(_arriving(others, state, "x"), "node", "left").select(
                "node", "base", "rest", F.col("was").alias("before"), better.alias("x")
            )
        state = state.checkpoint()
        error = state.agg(F.max(F.abs(F.col("x") - F.col("before")) * F.col("rest") / F.col("base"))).first()[0]
        if error is None or error <= tolerance:
            break
    else:
        raise RuntimeError(f"scores not settled after {max_checks} checks")

    found = state.select("node", "x")
    for gone, entering in reversed(taken):
        found = found.unionByName(_added(gone, _arriving(entering.select("u", "v", "p"), found, "x"), "x")).checkpoint()
    mean = found.agg(F.avg("x")).first()[0] or 1.0
    return found.select("node", (F.col("x") / F.lit(mean)).alias("score"))
