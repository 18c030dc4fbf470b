"""Streams over landed files that arrive in several chunks, with a restart in between.

Each test cuts a landed table into chunks by ``seq`` (the order responses
landed), streams the first half, stops, lands the rest and resumes from the
same checkpoint.  The final tables must equal the batch answer.
"""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from inventa import schemas
from inventa.plans import inventory, refresh
from inventa.streaming import ingest
from inventa.streaming import refresh as stream_refresh
from tests.oracle import assert_same

WINDOWS_SQL = stream_refresh.REFRESH_STATUS_WINDOWS_SQL
ALERTS_SQL = stream_refresh.REFRESH_FAILURE_ALERTS_SQL


def chunk(spark, root, table, folder, parts):
    """Write the table's rows as ``parts`` files cut by seq, named in landing order."""
    rows = spark.read.parquet(f"{root}/{table}.parquet")
    top = rows.agg(F.max("seq")).first()[0] or 0
    os.makedirs(folder)
    names = []
    for i in range(parts):
        lo, hi = i * top // parts, (i + 1) * top // parts
        tmp = f"{folder}/_tmp{i}"
        rows.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(tmp)
        data = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        name = f"{folder}/_part{i:03d}.parquet"
        os.rename(f"{tmp}/{data}", name)
        names.append(name)
    return names


def land(names, upto, source):
    """Copy the first ``upto`` chunks into the source; later chunks get later modification times.

    The file source takes new files in modification-time order, so distinct
    times keep the landing order.
    """
    base = time.time() - 3600
    for i, name in enumerate(names[:upto]):
        target = f"{source}/{os.path.basename(name)[1:]}"
        if not os.path.exists(target):
            shutil.copy(name, target)
            os.utime(target, (base + i, base + i))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_completion_stream_equals_batch_after_restart(spark, roots, scratch, which):
    if which not in roots:
        pytest.skip("no such data folder")
    root = roots[which]
    names = chunk(spark, root, "refresh_polls", f"{scratch}/chunks", 6)
    source = f"{scratch}/chunks"
    land(names, 3, source)
    first = stream_refresh.run_completions(
        spark, source, f"{scratch}/out", f"{scratch}/ck", file_glob="part*.parquet", max_files_per_trigger=1, finish=False
    )
    assert first.count() > 0
    land(names, 6, source)
    runs = stream_refresh.run_completions(
        spark, source, f"{scratch}/out", f"{scratch}/ck", file_glob="part*.parquet", max_files_per_trigger=1
    )
    assert_same(runs.select(*stream_refresh.COMPLETION_COLUMNS), root, refresh.REFRESH_COMPLETION_SQL)


def test_failure_alerts_once_per_run(spark, roots, scratch):
    root = roots["sf0.001"]
    names = chunk(spark, root, "refresh_polls", f"{scratch}/chunks", 4)
    land(names, 4, f"{scratch}/chunks")
    alerts = stream_refresh.run_completions(
        spark, f"{scratch}/chunks", f"{scratch}/out", f"{scratch}/ck", file_glob="part*.parquet",
        max_files_per_trigger=1, status="Failed",
    ).select(*stream_refresh.ALERT_COLUMNS)
    assert alerts.groupBy("datasetId", "runId").count().where("count > 1").count() == 0
    assert_same(alerts, root, ALERTS_SQL)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_status_windows_equal_batch_after_restart(spark, roots, scratch, which):
    if which not in roots:
        pytest.skip("no such data folder")
    root = roots[which]
    names = chunk(spark, root, "refresh_polls", f"{scratch}/chunks", 6)
    source = f"{scratch}/chunks"
    land(names, 2, source)
    stream_refresh.run_status_windows(
        spark, source, f"{scratch}/out", f"{scratch}/ck", file_glob="part*.parquet", max_files_per_trigger=1, finish=False
    )
    land(names, 6, source)
    windows = stream_refresh.run_status_windows(
        spark, source, f"{scratch}/out", f"{scratch}/ck", file_glob="part*.parquet", max_files_per_trigger=1
    )
    assert windows.groupBy("window_start", "status").count().where("count > 1").count() == 0
    assert_same(windows, root, WINDOWS_SQL)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_ingest_equals_unnest_after_restart_and_relanding(spark, roots, scratch, which):
    if which not in roots:
        pytest.skip("no such data folder")
    root = roots[which]
    names = chunk(spark, root, "dataset_pages", f"{scratch}/chunks", 5)
    source = f"{scratch}/chunks"
    land(names, 2, source)
    args = (f"{scratch}/items", f"{scratch}/rejects", f"{scratch}/ck")
    ingest.run_ingest(spark, source, *args, file_glob="part*.parquet", max_files_per_trigger=1)
    land(names, 5, source)
    shutil.copy(names[0], f"{source}/part900.parquet")
    os.utime(f"{source}/part900.parquet", (time.time(), time.time()))
    items, rejects = ingest.run_ingest(spark, source, *args, file_glob="part*.parquet", max_files_per_trigger=2)
    assert_same(items.select(*ingest.ITEM_COLUMNS), root, inventory.ENVELOPE_UNNEST_SQL)
    assert_same(rejects, root, inventory.RESPONSE_REJECTS_SQL)


@pytest.mark.parametrize("parts", [1, 4])
def test_jobs_read_files_and_folders_alike_and_resume(spark, roots, scratch, parts):
    root = roots["sf0.001"]
    for table in ("refresh_polls", "dataset_pages"):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        if parts == 1:
            os.makedirs(f"{scratch}/in", exist_ok=True)
            shutil.copy(f"{root}/{table}.parquet", f"{scratch}/in/{table}.parquet")
        else:
            rows.repartition(parts).write.parquet(f"{scratch}/in/{table}.parquet")
    for _ in range(2):  # the second run finds nothing new
        runs = stream_refresh.refresh_completion_job(spark, f"{scratch}/in", f"{scratch}/runs")
        assert_same(runs, root, refresh.REFRESH_COMPLETION_SQL)
        items = ingest.response_stream_ingest_job(spark, f"{scratch}/in", f"{scratch}/items")
        assert_same(items, root, inventory.ENVELOPE_UNNEST_SQL)


def test_run_polled_again_much_later_is_emitted_once(spark, scratch):
    """Made-up polls: one run seen completed twice, 30 hours apart, then another run days later."""
    body = '{"value":[{"status":"Completed","startTime":"2026-05-01T00:00:00Z"}]}'
    landed = [("r1", 1), ("r1", 31), ("r2", 200), ("r3", 400)]
    for i, (run, hour) in enumerate(landed):
        row = [("w", "d", run, i, 200, body, hour * 3600)]
        df = spark.createDataFrame(row, "workspace_id string, dataset_id string, run_id string, seq long, status_code int, body string, s long")
        df = df.select("workspace_id", "dataset_id", "run_id", F.timestamp_seconds("s").alias("observed_at"), "seq", "status_code", "body")
        df.write.mode("append").parquet(f"{scratch}/polls")
        emitted = stream_refresh.run_completions(spark, f"{scratch}/polls", f"{scratch}/out", f"{scratch}/ck", finish=False)
    assert sorted(r.runId for r in emitted.collect()) == ["r1", "r2"]


def test_a_later_run_reads_only_new_files_and_counts_late_polls(spark, scratch):
    """Made-up polls: the second file tells of an earlier end, days behind the newest poll of the first."""
    columns = "workspace_id string, dataset_id string, run_id string, seq long, status_code int, body string, s long"
    body = lambda status: f'{{"value":[{{"status":"{status}"}}]}}'
    for n, landed in enumerate([[("r1", 100, "Completed"), ("r2", 300, "Completed")], [("r1", 50, "Failed")]]):
        rows = [("w", "d", run, 10 * n + i, 200, body(status), hour * 3600) for i, (run, hour, status) in enumerate(landed)]
        df = spark.createDataFrame(rows, columns).withColumn("observed_at", F.timestamp_seconds("s")).drop("s")
        df.select(*schemas.REFRESH_POLLS.fieldNames()).coalesce(1).write.parquet(f"{scratch}/in{n}")
        os.makedirs(f"{scratch}/polls", exist_ok=True)
        for name in os.listdir(f"{scratch}/polls"):  # what was read before is unreadable from now on
            with open(f"{scratch}/polls/{name}", "w") as old:
                old.write("not a table")
        data = [f for f in os.listdir(f"{scratch}/in{n}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/in{n}/{data}", f"{scratch}/polls/part{n}.parquet")
        runs = stream_refresh.run_completions(spark, f"{scratch}/polls", f"{scratch}/runs", f"{scratch}/ck1")
        windows = stream_refresh.run_status_windows(spark, f"{scratch}/polls", f"{scratch}/windows", f"{scratch}/ck2")
        assert windows.count() == 2 + n
    assert sorted((r.runId, r.status) for r in runs.collect()) == [("r1", "Failed"), ("r2", "Completed")]
