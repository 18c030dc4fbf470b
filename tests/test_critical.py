"""Scores of a random walk against a dense solution, on small graphs and on the landed tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inventa.operators.walks import walk_scores
from inventa.plans.critical import critical_datasets_job
from tests.oracle import duck


def dense_scores(nodes, links, follow=0.85):
    place = {n: i for i, n in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for u, v in links:
        steps[place[u], place[v]] = 1
    outs = steps.sum(1, keepdims=True)
    steps = np.where(outs > 0, follow * steps / np.maximum(outs, 1) + (1 - follow) / len(nodes), 1 / len(nodes))
    share = np.linalg.solve(np.vstack([(steps.T - np.eye(len(nodes)))[:-1], np.ones(len(nodes))]), np.eye(len(nodes))[-1])
    return dict(zip(nodes, share * len(nodes)))


@pytest.mark.parametrize("seed", range(3))
def test_scores_of_random_graphs(spark, seed):
    r = np.random.default_rng(seed)
    nodes = [f"{kind}{i}" for kind, n in (("r", 30), ("d", 12), ("w", 6)) for i in range(n)]
    # a hot dataset, reports with several datasets, nodes without links, and datasets in several workspaces
    links = {(f"r{i}", f"d{0 if r.random() < 0.4 else r.integers(11)}") for i in range(28) for _ in range(r.integers(0, 3))}
    links |= {(f"d{i}", f"w{r.integers(6)}") for i in range(11) for _ in range(r.integers(0, 3))}
    links |= {(f"w{r.integers(5)}", f"r{i}") for i in range(29) for _ in range(r.integers(0, 3))}
    found = walk_scores(
        spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(sorted(links), "u string, v string"),
        [F.col("node").startswith("r"), F.col("node").startswith("d")],
    )
    found, right = {x.node: x.score for x in found.collect()}, dense_scores(nodes, links)
    assert found.keys() == right.keys() and all(found[n] == pytest.approx(right[n], rel=1e-8) for n in nodes)


def test_a_graph_without_nodes_has_no_scores(spark):
    assert walk_scores(spark.createDataFrame([], "node string"), spark.createDataFrame([], "u string, v string"), []).isEmpty()


def test_datasets_of_the_tables(spark, roots):
    for root in roots.values():
        items = lambda table: duck(root).sql(f"""SELECT DISTINCT i->>'id' AS id, workspace, i->>'datasetId' AS dataset FROM (
            SELECT {"NULL" if table == "workspace_pages" else "workspace_id"} AS workspace, unnest((body::JSON->'value')::JSON[]) AS i FROM {table}
            WHERE snapshot_at = (SELECT max(snapshot_at) FROM {table}) AND status_code BETWEEN 200 AND 299 AND json_valid(body)
              AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' AND NOT json_exists(body, '$.error') END) WHERE i->>'id' IS NOT NULL""").fetchall()
        workspaces, datasets, reports = items("workspace_pages"), items("dataset_pages"), items("report_pages")
        nodes = sorted({("w", i) for i, *_ in workspaces} | {("d", i) for i, *_ in datasets} | {("r", i) for i, *_ in reports})
        links = {(("r", i), ("d", d)) for i, _, d in reports} | {(("d", i), ("w", w)) for i, w, _ in datasets} | {(("w", w), ("r", i)) for i, w, _ in reports}
        links = {(u, v) for u, v in links if {u, v} <= set(nodes)}
        right = dense_scores(nodes, links)
        found = {x.datasetId: x for x in critical_datasets_job(spark, root).collect()}
        assert found.keys() == {i for i, *_ in datasets}
        for i, x in found.items():
            assert x.score == pytest.approx(right["d", i], rel=1e-7) and x.reports == sum(v == ("d", i) and u[0] == "r" for u, v in links)
