"""Connected components against a brute-force union-find on graphs built here."""

import random

import pytest

from inventa.operators.graph import connected_components


def brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    # a long path, so the answer needs many hops; plus a self-loop, a repeated edge and an edge to an unknown node
    edges += [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300, 399)]
    edges += [("n0001", "n0001"), ("n0002", "n0003"), ("n0002", "n0003"), ("n0004", "unknown")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes] + [(None,)], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    rows = {r["node"]: r["group_id"] for r in got.collect()}
    assert rows == brute_force(nodes, edges)
