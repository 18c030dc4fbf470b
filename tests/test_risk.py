"""Failure risk on small landed tables built here, where some datasets fail far more often."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from inventa.plans import risk

SNAPSHOT = dt.datetime(2026, 6, 8, 2, 0)


def _history_rows(n_datasets=60, n_refreshes=12, seed=7):
    """Made-up refresh histories: the first fifth of the datasets fail 80% of the time, the rest 5%."""
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for d in range(n_datasets):
        flaky = d < n_datasets // 5
        items = []
        for k in range(n_refreshes):
            start = dt.datetime(2026, 5, 1) + dt.timedelta(hours=12 * k + d % 7)
            failed = rnd.random() < (0.8 if flaky else 0.05)
            items.append({
                "requestId": f"r-{d}-{k}",
                "refreshType": "Scheduled",
                "startTime": start.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                "endTime": (start + dt.timedelta(minutes=5)).strftime("%Y-%m-%dT%H:%M:%SZ"),
                "status": "Failed" if failed else "Completed",
            })
        seq += 1
        rows.append((f"w-{d % 5}", f"d-{d:03d}", seq, 200, json.dumps({"value": items[::-1]})))
    # odd rows: an error answer, a cut-off body and an empty history
    rows.append(("w-0", "d-000", seq + 1, 500, '{"error":{"code":"x","message":"y"}}'))
    rows.append(("w-0", "d-001", seq + 2, 200, '{"value":[{"requestId":"r-x"'))
    rows.append(("w-1", "d-999", seq + 3, 200, '{"value":[]}'))
    return rows


def _tables(spark, n_datasets=60):
    history = spark.createDataFrame(
        _history_rows(n_datasets),
        "workspace_id string, dataset_id string, seq bigint, status_code int, body string",
    ).withColumn("fetched_at", F.lit(SNAPSHOT))
    items = [{"id": f"d-{d:03d}", "name": f"ds {d}", "isRefreshable": True} for d in range(n_datasets)]
    items.append({"id": "d-999", "name": None, "isRefreshable": False})
    pages = spark.createDataFrame(
        [(SNAPSHOT, "w-0", 1, SNAPSHOT, 200, json.dumps({"value": items}))],
        "snapshot_at timestamp, workspace_id string, seq bigint, fetched_at timestamp, status_code int, body string",
    )
    schedules = spark.createDataFrame(
        [("w-0", "d-000", 1, 200, '{"days":["Monday"],"times":["07:00"]}'), ("w-0", "d-002", 2, 404, None)],
        "workspace_id string, dataset_id string, seq bigint, status_code int, body string",
    ).withColumn("fetched_at", F.lit(SNAPSHOT))
    return history, pages, schedules


def test_one_probability_per_dataset_and_flaky_ranked_higher(spark):
    history, pages, schedules = _tables(spark)
    out = risk.refresh_failure_risk(history, pages, schedules).collect()
    by_id = {r["datasetId"]: r for r in out}
    assert len(by_id) == len(out) == 61
    assert all(0.0 < r["failure_probability"] < 1.0 for r in out)
    flaky = [by_id[f"d-{d:03d}"]["failure_probability"] for d in range(12)]
    stable = [by_id[f"d-{d:03d}"]["failure_probability"] for d in range(12, 60)]
    assert sum(flaky) / len(flaky) > 2 * sum(stable) / len(stable)
    assert by_id["d-999"]["finished_refreshes"] == 0


def test_held_out_log_loss_beats_base_rate(spark):
    history, pages, schedules = _tables(spark, n_datasets=100)
    examples = risk.training_examples(risk.finished_refreshes(history), risk.dataset_properties(pages, schedules))
    cut = dt.datetime(2026, 5, 5)
    train, test = examples.where(F.col("t") < F.lit(cut)), examples.where(F.col("t") >= F.lit(cut))
    model = risk.fit_risk_model(train)
    scored = risk.failure_probability(model, test)
    base = train.agg(F.avg("label")).first()[0]

    def log_loss(p):
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))

    row = scored.select(log_loss(F.col("failure_probability")).alias("m"), log_loss(F.lit(base)).alias("b")).first()
    assert row["m"] < 0.8 * row["b"]
