"""Changes in refresh durations: the best cut, planted changes, and the job over the tables."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inventa.plans.incidents import REFRESH_INCIDENT_REPORT_SQL, refresh_incident_report_job
from inventa.plans.slowdowns import change_points, duration_changes, refresh_duration_changes_job
from tests.oracle import assert_same


def cost(values, cuts):
    n, parts = len(values), np.split(values, cuts)
    noise = (np.diff(values) ** 2).mean() / 2
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 5 * math.log(n) * noise * len(cuts)


def plain_least_cost(values):
    """Least cost over all cuts into parts of five or more, each tried."""
    best = {0: {0: 0.0}}  # by end, then by number of parts
    for end in range(5, len(values) + 1):
        best[end] = {}
        for start in [s for s in best if end - s >= 5]:
            part = values[start:end]
            for k, c in best[start].items():
                best[end][k + 1] = min(best[end].get(k + 1, math.inf), c + ((part - part.mean()) ** 2).sum())
    price = 5 * math.log(len(values)) * (np.diff(values) ** 2).mean() / 2
    return min(c + price * (k - 1) for k, c in best[len(values)].items())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 14), st.integers(-3, 3)), min_size=1, max_size=6), st.integers(0, 99))
def test_the_cut_costs_least(levels, seed):
    r = np.random.default_rng(seed)
    values = np.concatenate([level + r.normal(0, 0.3, n) for n, level in levels])
    cuts = change_points(values)
    if len(values) < 10:
        assert cuts == []
        return
    assert all(b - a >= 5 for a, b in zip([0, *cuts], [*cuts, len(values)]))
    assert math.isclose(cost(values, cuts), plain_least_cost(values), rel_tol=1e-9)


def test_planted_changes(spark):
    # made-up refreshes: one dataset gets slower after 40, one faster, one stays, one has too few
    r, rows = np.random.default_rng(5), []
    for name, levels in {"slow": [60] * 40 + [180] * 30, "fast": [180] * 40 + [60] * 30, "same": [60] * 70, "few": [60] * 4 + [600] * 5}.items():
        for i, seconds in enumerate(levels):
            start = dt.datetime(2026, 5, 1) + dt.timedelta(hours=i)
            end = start + dt.timedelta(seconds=seconds * float(np.exp(r.normal(0, 0.1))))
            rows += [(name, f"{i}", start.isoformat() + "Z", end.isoformat() + "Z", "Completed"), (name, f"x{i}", start.isoformat() + "Z", None, "Failed")]
    found = duration_changes(spark.createDataFrame(rows, "dataset_id string, requestId string, startTime string, endTime string, status string")).collect()
    assert [(x.datasetId, x.changed_at) for x in found] == [("slow", dt.datetime(2026, 5, 2, 16))]
    assert 55 < found[0].before_seconds < 65 and 170 < found[0].after_seconds < 190


def test_jobs_over_the_tables(spark, roots):
    for root in roots.values():
        assert all(x.after_seconds > x.before_seconds for x in refresh_duration_changes_job(spark, root).collect())
        assert_same(refresh_incident_report_job(spark, root), root, REFRESH_INCIDENT_REPORT_SQL)
