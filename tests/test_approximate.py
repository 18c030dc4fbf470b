"""Approximate answers checked against exact ones computed by DuckDB, within the allowed error,
and graph groups checked against a brute-force union-find."""

import math
from collections import defaultdict

import pytest

from inventa.plans import analysis, history
from inventa.plans import sqltext as _q
from tests.oracle import duck
from tests.test_graph import brute_force

_DURATIONS = f"""SELECT "refreshType", epoch_us({_q.instant('e')}) - epoch_us({_q.instant('s')}) AS us FROM (
  SELECT dataset_id, "requestId", arg_max(struct_pack(s := "startTime", e := "endTime", st := status, rt := "refreshType"),
         seq * 1000000 + pos) AS v
  FROM ({_q.items(_q.usable('refresh_history', dedup=False, error_key_allowed=True), 'dataset_id, seq', _q.REFRESH_FIELDS)}) h
  GROUP BY ALL) r, LATERAL (SELECT v.s AS s, v.e AS e, v.rt AS "refreshType") t
  WHERE v.st = 'Completed' AND {_q.instant('e')} IS NOT NULL AND {_q.instant('s')} IS NOT NULL"""

_DAILY = f"""SELECT {_q.instant('v.s')}::DATE AS d, count(*) AS refreshes, count(DISTINCT dataset_id) AS datasets FROM (
  SELECT dataset_id, "requestId", arg_max(struct_pack(s := "startTime"), seq * 1000000 + pos) AS v
  FROM ({_q.items(_q.usable('refresh_history', dedup=False, error_key_allowed=True), 'dataset_id, seq', _q.REFRESH_FIELDS)}) h
  GROUP BY ALL) r WHERE {_q.instant('v.s')} IS NOT NULL GROUP BY 1"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_dir_all, which):
    root = f"{data_dir_all}/{which}"
    con = duck(root)
    groups = defaultdict(list)
    for rtype, us in con.execute(_DURATIONS).fetchall():
        groups[rtype].append(us / 1e6)
    con.close()
    got = {r["refreshType"]: r for r in history.refresh_duration_quantiles_job(spark, root).collect()}
    assert set(got) == set(groups)
    for rtype, values in groups.items():
        values.sort()
        n = len(values)
        assert got[rtype]["refreshes"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            exact = math.ceil(q * n)
            lo, hi = max(1, exact - slack), min(n, exact + slack)
            allowed = values[lo - 1:hi]
            assert any(math.isclose(got[rtype][col], v, abs_tol=1e-6) for v in allowed), (rtype, q)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_distinct_estimate_within_error(spark, data_dir_all, which):
    root = f"{data_dir_all}/{which}"
    con = duck(root)
    exact = {d: (n, k) for d, n, k in con.execute(_DAILY).fetchall()}
    con.close()
    got = {r["refresh_day"]: r for r in history.daily_refreshed_datasets_estimate_job(spark, root).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for day, (n, k) in exact.items():
        assert got[day]["refreshes"] == n
        err = abs(got[day]["datasets_estimate"] - k)
        assert err <= max(0.10 * k, 0.5)
        within5 += err <= max(0.05 * k, 0.5)
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_linked_groups_equal_union_find(spark, data_dir_all, which):
    root = f"{data_dir_all}/{which}"
    con = duck(root)
    nodes = [r[0] for r in con.execute(f"SELECT \"workspaceId\" FROM ({analysis.DISTINCT_WORKSPACES_SQL}) w").fetchall()]
    edges = con.execute(
        f'SELECT "reportWorkspaceId", "datasetWorkspaceId" FROM ({analysis.CROSS_WORKSPACE_REPORTS_SQL}) c'
    ).fetchall()
    con.close()
    want = brute_force(nodes, edges)
    sizes = defaultdict(int)
    for g in want.values():
        sizes[g] += 1
    got = {r["workspaceId"]: (r["group_id"], r["group_size"]) for r in analysis.linked_workspace_groups_job(spark, root).collect()}
    assert got == {n: (g, sizes[g]) for n, g in want.items()}
