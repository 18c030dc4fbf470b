"""Datasets in any period: estimates against exact counts, and summaries that grow by what is new."""

from inventa.config import fresh_dir
from inventa.plans.refresh import history_items
from inventa.functions.text import parse_instant, utc_date
from inventa.streaming.periods import datasets_in_any_period, datasets_in_any_period_job, summarize_new


def exact(history):
    rows = history_items(history).select("dataset_id", utc_date(parse_instant("startTime")).alias("d")).where("d is not null").distinct().collect()
    days = {}
    for r in rows:
        days.setdefault(r.d, set()).add(r.dataset_id)
    return {(a, b): len(set().union(*(s for d, s in days.items() if a <= d <= b))) for a in days for b in days if a <= b}


def assert_near(found, want):
    found = {(r.first_day, r.last_day): r.datasets_estimate for r in found.collect()}
    errors = sorted(abs(found[k] - n) / n for k, n in want.items())
    assert found.keys() == want.keys() and errors[-1] <= 0.1 and errors[int(len(errors) * 0.95)] <= 0.05


def test_estimates_are_near(spark, roots):
    for root in roots.values():
        assert_near(datasets_in_any_period_job(spark, root), exact(spark.read.parquet(f"{root}/refresh_history.parquet")))


def test_new_answers_are_added(spark, roots):
    history = spark.read.parquet(f"{roots['sf0.001']}/refresh_history.parquet")
    folder = fresh_dir(spark, "periods")
    for part in ("seq % 2 = 0", "seq % 2 = 1"):
        history.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/landed")
        summaries = summarize_new(spark, f"{folder}/landed", folder)
    assert summaries.count() == summarize_new(spark, f"{folder}/landed", folder).count()
    assert_near(datasets_in_any_period(summaries), exact(history))
    assert datasets_in_any_period(summaries.limit(0)).count() == 0
