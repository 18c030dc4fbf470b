"""Overdue runs: the settled result, and a stream that stops and goes on."""

import datetime as dt

from inventa.config import fresh_dir
from inventa.schemas import TRIGGER_RESPONSES
from inventa.streaming.overdue import REFRESH_OVERDUE_ALERTS_SQL, refresh_overdue_alerts_job, run_overdue_alerts
from tests.oracle import assert_same


def test_settled_alerts(spark, roots):
    for root in roots.values():
        assert_same(refresh_overdue_alerts_job(spark, root), root, REFRESH_OVERDUE_ALERTS_SQL)


def test_stream_goes_on_after_a_stop_and_repeats_nothing(spark):
    start, folder = dt.datetime(2026, 5, 1), fresh_dir(spark, "overdue")
    at = lambda hours: start + dt.timedelta(hours=hours)

    def land(name, triggers, polls):  # made-up answers: (run, hour) and (run, hour, status)
        rows = [("w", "d", run, at(h), i, 202) for i, (run, h) in enumerate(triggers)]
        spark.createDataFrame(rows, TRIGGER_RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/triggers")
        rows = [("w", "d", run, at(h), i, 200, '{"value":[{"status":"%s"}]}' % s) for i, (run, h, s) in enumerate(polls)]
        schema = "workspace_id string, dataset_id string, run_id string, observed_at timestamp, seq bigint, status_code int, body string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/polls")

    def run(finish=False):
        found = run_overdue_alerts(spark, f"{folder}/triggers", f"{folder}/polls", f"{folder}/out", finish=finish).collect()
        assert len(found) == len({r.runId for r in found})
        return {r.runId: r.lastStatus for r in found}

    land("a", [("done", 0), ("slow", 0), ("silent", 1)], [("done", 1, "Completed"), ("slow", 2, "NotStarted"), ("slow", 3, "Unknown"), ("slow", 13, "Completed")])
    assert run() == {}
    land("b", [("later", 90)], [("later", 91, "Unknown")])
    first = run()
    assert first == {"slow": "Unknown", "silent": None} and run() == first
    land("c", [("last", 200)], [("last", 201, "Unknown"), ("silent", 4, "Failed")])
    assert run() == first | {"later": "Unknown"}
    assert run(finish=True) == {"slow": "Unknown", "later": "Unknown"}
