"""Shared rights and dataset audiences against plain set arithmetic."""

import random
from collections import defaultdict

import pytest

from inventa.plans.access import access_roles, access_roles_job, dataset_audience_job, largest_common_sets
from tests.oracle import duck

ACCESS = "workspaceId string, identifier string, groupUserAccessRight string"


def brute_force_roles(held, least):
    """Intersections of the principals' own grants are the only candidates."""
    sets = {frozenset(s) for s in held.values()}
    closed, new = set(sets), set(sets)
    while new:
        new = {a & b for a in new for b in sets} - closed
        closed |= new
    count = lambda c: sum(c <= s for s in held.values())
    shared = {c: count(c) for c in closed if len(c) > 1 and count(c) >= least}
    return {(", ".join(sorted(c)), len(c), n) for c, n in shared.items() if not any(c < d for d in shared)}


def items(con, table, where="true", newest=False):
    """(workspace, item) of the usable answers; only each workspace's greatest seq with ``newest``."""
    usable = f"""SELECT * FROM {table} WHERE {where} AND status_code BETWEEN 200 AND 299 AND json_valid(body)
        AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' AND NOT json_exists(body, '$.error') END"""
    if newest:
        usable = f"SELECT workspace_id, max_by(body, seq) AS body FROM ({usable}) GROUP BY 1"
    return con.sql(f"""SELECT workspace_id, i->>'id', i->>'datasetId', i->>'identifier', i->>'groupUserAccessRight'
        FROM (SELECT workspace_id, unnest((body::JSON->'value')::JSON[]) AS i FROM ({usable}))""").fetchall()


@pytest.mark.parametrize("seed", range(4))
def test_largest_common_sets(seed):
    r = random.Random(seed)
    held = {p: {f"g{i:02}" for i in range(12) if r.random() < (0.2 + 0.6 * (i % 3 == 0))} for p in range(40)}
    rows = defaultdict(int)
    for s in held.values():
        rows[frozenset(s)] += 1
    found = {(", ".join(sorted(s)), len(s), n) for s, n in largest_common_sets(rows, 4) if len(s) > 1}
    assert found == brute_force_roles(held, 4)


def test_roles_of_small_access_lists(spark):
    everyone = [("w0", f"P{i} ", "Viewer") for i in range(30)]
    team = [(w, f"p{i}", "Member") for w in ("w1", "w2") for i in range(6)]
    admins = [(f"w{w}", f"p{i}", "Admin") for w in range(40) for i in range(10, 15)]
    rows = everyone + team + admins + team + [("w1", None, "Member"), ("w1", "p9", None), ("w3", "p0", "Member")]
    held = defaultdict(set)
    for w, p, right in rows:
        if p and right:
            held[p.strip().lower()].add(f"{w}:{right}")
    found = access_roles(spark.createDataFrame(rows, ACCESS), 5).collect()
    assert len(found) == 2 and {tuple(x) for x in found} == brute_force_roles(held, 5)
    assert access_roles(spark.createDataFrame([], ACCESS)).isEmpty()


def test_roles_of_the_tables(spark, roots):
    for root in roots.values():
        held = defaultdict(set)
        for workspace, _, _, who, right in items(duck(root), "tenant2_responses", "resource = 'users'", newest=True):
            if who is not None and right is not None:
                held[who.strip().lower()].add(f"{workspace}:{right}")
        found = [tuple(x) for x in access_roles_job(spark, root).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_force_roles(held, 5)


def test_audience_of_the_tables(spark, roots):
    for root in roots.values():
        con = duck(root)
        latest = lambda t: f"snapshot_at = (SELECT max(snapshot_at) FROM {t})"
        home, through, people = defaultdict(set), defaultdict(set), defaultdict(set)
        for w, i, *_ in items(con, "dataset_pages", latest("dataset_pages")):
            home[i].add(w)
        for w, _, d, *_ in items(con, "report_pages", latest("report_pages")):
            through[d].add(w)
        for w, _, _, who, _ in items(con, "access_pages", newest=True):
            if who is not None:
                people[w].add(who.strip().lower())
        known = {w for w, in con.sql("""SELECT DISTINCT workspace_id FROM access_pages WHERE status_code BETWEEN 200 AND 299 AND json_valid(body)
            AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' AND NOT json_exists(body, '$.error') END""").fetchall()}
        right = set()
        for i in home.keys() - {None}:
            inside = set().union(*(people[w] for w in home[i]))
            reached = inside.union(*(people[w] for w in through[i]))
            right.add((i, len(reached), len(reached - inside), len((home[i] | through[i]) - known)))
        found = [tuple(x) for x in dataset_audience_job(spark, root).collect()]
        assert len(found) == len(set(found)) and set(found) == right
