"""Days, hours and weekdays are UTC whatever the session time zone."""

import pytest

from inventa.plans import adherence, history, refresh
from inventa.streaming import refresh as stream_refresh
from tests.oracle import rows_of_spark

JOBS = [
    history.daily_refreshed_datasets_estimate_job,
    history.peak_refresh_concurrency_job,
    adherence.schedule_adherence_job,
    history.refresh_gaps_job,
    history.stale_datasets_job,
    refresh.refresh_outcome_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_time_zone(spark, roots, job):
    root = roots["odd"] if "odd" in roots else roots["sf0.001"]
    utc = rows_of_spark(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows_of_spark(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_hourly_windows_in_another_session_time_zone(spark, roots):
    root = roots["sf0.001"]
    polls = spark.read.parquet(f"{root}/refresh_polls.parquet")
    utc = rows_of_spark(stream_refresh.status_windows(stream_refresh.informative_polls(polls)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = rows_of_spark(stream_refresh.status_windows(stream_refresh.informative_polls(polls)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
