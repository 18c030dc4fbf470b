"""Catalog writes: the all-or-nothing inventory snapshot, overwrites, bounded files and file listings."""

import os

import pytest
from pyspark.sql import functions as F

from inventa import schemas
from inventa.config import fresh_dir, local_path
from inventa.plans import inventory, tables
from inventa.sources.landed import latest_snapshots, read_table
from tests.oracle import rows_of_spark, rows_of_sql

REJECTS_SQL = """SELECT '{name}', count(*) FROM (SELECT DISTINCT ON (seq) * FROM {table}
  WHERE snapshot_at = (SELECT {pick}(snapshot_at) FROM workspace_pages)) p
  WHERE NOT (status_code BETWEEN 200 AND 299 AND coalesce(CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error') END, false))"""


def _expected_rejects(root, pick):
    out = {}
    for name, table in (("workspace_list", "workspace_pages"), ("dataset_list", "dataset_pages"), ("report_list", "report_pages")):
        (row,) = rows_of_sql(root, REJECTS_SQL.format(name=name, table=table, pick=pick)).keys()
        out[name] = row[1]
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_snapshot_writes_all_three_or_none(spark, roots, which):
    if which not in roots:
        pytest.skip("no such data folder")
    root = roots[which]
    ws, ds, rp = (read_table(spark, root, t) for t in ("workspace_pages", "dataset_pages", "report_pages"))
    snaps = sorted(latest_snapshots(ws, 10))
    db = tables.create_database(spark)

    first = {r["table_name"]: r for r in tables.inventory_snapshot(spark, ws, ds, rp, db, snaps[0]).collect()}
    want = _expected_rejects(root, "min")
    assert {n: r["rejected"] for n, r in first.items()} == want
    clean = sum(want.values()) == 0
    assert all(r["written"] == clean for r in first.values())
    lists = {
        "workspace_list": inventory.workspace_list(ws, snaps[0]),
        "dataset_list": inventory.dataset_list(ds, snaps[0]),
        "report_list": inventory.report_list(rp, snaps[0]),
    }
    for name, lst in lists.items():
        assert first[name]["row_count"] == lst.count()
        if clean:
            stored = spark.table(f"{db}.{name}")
            assert stored.columns == lst.columns
            assert all(t == "string" for _, t in stored.dtypes)
            assert rows_of_spark(stored) == rows_of_spark(lst)
    before = {n: rows_of_spark(spark.table(f"{db}.{n}")) for n in lists if clean}

    latest = {r["table_name"]: r for r in tables.inventory_snapshot(spark, ws, ds, rp, db).collect()}
    want = _expected_rejects(root, "max")
    assert {n: r["rejected"] for n, r in latest.items()} == want
    if sum(want.values()):
        assert not any(r["written"] for r in latest.values())
        for name in before:
            assert rows_of_spark(spark.table(f"{db}.{name}")) == before[name]
    rejects = spark.table(f"{db}.response_rejects")
    assert set(rejects.columns) >= {"snapshot_at", "workspace_id", "seq", "status_code", "reason", "table_name"}


def test_overwrite_twice_equals_once_and_keeps_location(spark, roots):
    root = roots["sf0.001"]
    pages = read_table(spark, root, "dataset_pages")
    snaps = sorted(latest_snapshots(pages, 2))
    db = tables.create_database(spark)
    name = f"{db}.dataset_list"
    location = fresh_dir(spark, "dataset_list")
    tables.table_create(spark, name, schemas.string_schema(schemas.DATASET_LIST_COLUMNS), location)
    assert spark.table(name).count() == 0
    tables.table_overwrite(inventory.dataset_list(pages, snaps[0]), name)
    for _ in range(2):
        tables.table_overwrite(inventory.dataset_list(pages, snaps[-1]), name)
    assert local_path(tables.table_location(spark, name)) == local_path(location)
    assert rows_of_spark(spark.table(name)) == rows_of_spark(inventory.dataset_list(pages, snaps[-1]))
    assert rows_of_spark(tables.table_overwrite_job(spark, root)) == rows_of_spark(inventory.dataset_list(pages))


@pytest.mark.parametrize("files", [1, 3])
def test_compact_write_bounds_files(spark, roots, files):
    root = roots["sf0.001"]
    out = tables.compact_write_job(spark, root, files=files)
    paths = {local_path(p) for p in out.inputFiles()}
    assert 1 <= len(paths) <= files
    assert rows_of_spark(out) == rows_of_spark(inventory.report_list(read_table(spark, root, "report_pages")))


def test_storage_inventory_lists_exactly_the_data_files(spark, roots):
    listed = tables.storage_inventory_job(spark, roots["sf0.001"]).collect()
    assert listed
    found = {local_path(r["path"]): r["length"] for r in listed}
    store = os.path.commonpath(list(found))
    while not os.path.basename(store).startswith("store-"):
        store = os.path.dirname(store)
    on_disk = {}
    for folder, _, names in os.walk(store):
        for n in names:
            full = os.path.join(folder, n)
            if not n.startswith(("_", ".")) and os.path.getsize(full) > 0:
                on_disk[full] = os.path.getsize(full)
    assert found == on_disk
    assert all(r["modificationTime"] is not None for r in listed)


def test_workspace_reports_filter_reaches_the_scan(spark, roots):
    out = tables.workspace_reports_job(spark, roots["sf0.001"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(workspaceId), EqualTo(workspaceId," in plan
    assert out.where(F.col("workspaceId").isNull()).count() == 0


def test_snapshot_of_empty_lists_gives_typed_empty_tables(spark):
    import datetime as dt

    at = dt.datetime(2026, 6, 1, 2, 0)
    # made-up landed answers: every list is empty, one answer is the bare object {}
    ws = spark.createDataFrame(
        [(at, 1, at, 200, '{"value":[]}')],
        "snapshot_at timestamp, seq bigint, fetched_at timestamp, status_code int, body string",
    )
    pages = spark.createDataFrame(
        [(at, "w1", 2, at, 200, "{}"), (at, "w1", 3, at, 200, '{"value":[]}')],
        "snapshot_at timestamp, workspace_id string, seq bigint, fetched_at timestamp, status_code int, body string",
    )
    db = tables.create_database(spark)
    summary = {r["table_name"]: r for r in tables.inventory_snapshot(spark, ws, pages, pages, db).collect()}
    assert all(r["written"] and r["row_count"] == 0 and r["rejected"] == 0 for r in summary.values())
    for name, cols in (("workspace_list", schemas.WORKSPACE_LIST_COLUMNS), ("dataset_list", schemas.DATASET_LIST_COLUMNS),
                       ("report_list", schemas.REPORT_LIST_COLUMNS)):
        stored = spark.table(f"{db}.{name}")
        assert stored.columns == cols and stored.count() == 0
        assert all(t == "string" for _, t in stored.dtypes)


def test_json_files_scan_objects_and_arrays(spark):
    import json as _json
    import tempfile

    from inventa.sources.json_records import json_files_scan

    folder = tempfile.mkdtemp(prefix="run-")
    # made-up landed JSON files: an object, a top-level array, and objects with differing keys
    with open(f"{folder}/a.json", "w") as fh:
        _json.dump({"id": "w1", "name": "One"}, fh, indent=2)
    with open(f"{folder}/b.json", "w") as fh:
        _json.dump([{"id": "w2"}, {"id": "w3", "name": "Three", "extra": 1}], fh)
    rows = {r["id"]: r.asDict() for r in json_files_scan(spark, folder).collect()}
    assert set(rows) == {"w1", "w2", "w3"}
    assert rows["w2"]["name"] is None and rows["w1"]["extra"] is None
    typed = json_files_scan(spark, folder, schemas.WORKSPACE_ITEM)
    assert typed.columns == ["id", "name"] and typed.count() == 3


def test_table_scan_and_drop_keep_external_files(spark, roots):
    pages = read_table(spark, roots["sf0.001"], "report_pages")
    db = tables.create_database(spark)
    name = f"{db}.report_list"
    location = fresh_dir(spark, "report_list")
    tables.table_overwrite(inventory.report_list(pages), name, location)
    assert tables.table_scan(spark, name, ["reportId", "workspaceId"]).columns == ["reportId", "workspaceId"]
    before = spark.read.parquet(location).count()
    tables.table_drop(spark, name)
    assert not spark.catalog.tableExists(name)
    assert spark.read.parquet(location).count() == before
    tables.table_drop(spark, name)


def _at(pages, micros):
    return pages.where(F.unix_micros("snapshot_at") == micros)


def test_merging_a_snapshot_again_changes_nothing(spark, roots):
    pages = read_table(spark, roots["sf0.001"], "dataset_pages")
    newest, oldest = latest_snapshots(pages, 2)
    name = f"{tables.create_database(spark)}.dataset_history"
    once = rows_of_spark(tables.dataset_history(spark, pages, name))
    for micros in (newest, oldest):
        assert rows_of_spark(tables.dataset_history(spark, _at(pages, micros), name)) == once
    one_by_one = f"{tables.create_database(spark)}.dataset_history"
    for micros in (oldest, newest):
        tables.dataset_history(spark, _at(pages, micros), one_by_one)
    assert rows_of_spark(spark.table(one_by_one)) == once


def test_jobs_continue_in_a_named_database(spark, roots):
    root = roots["sf0.001"]
    name = "kept_" + fresh_dir(spark, "x")[-12:]
    first = rows_of_spark(tables.dataset_history_merge_job(spark, root, name))
    assert rows_of_spark(tables.dataset_history_merge_job(spark, root, name)) == first
    summary = rows_of_spark(tables.inventory_snapshot_job(spark, root, name))
    assert rows_of_spark(tables.inventory_snapshot_job(spark, root, name)) == summary
    assert rows_of_spark(tables.table_overwrite_job(spark, root, name)) == rows_of_spark(tables.table_overwrite_job(spark, root))


def test_catch_up_loads_each_snapshot_once(spark):
    import datetime as dt

    days = [dt.datetime(2026, 6, d, 2, 0) for d in (1, 2, 3, 4)]
    columns = "snapshot_at timestamp, workspace_id string, seq bigint, status_code int, body string"

    # made-up landed answers: the first and third snapshot have a failed response, the fourth lists nothing
    def pages(count, kind, bad=()):
        item = '{"id":"%s%d","name":"n","webUrl":"https://h/groups/w/x","reportType":"PowerBIReport"}'
        rows = []
        for i, day in enumerate(days[:count]):
            body = ",".join(item % (kind, k) for k in range(i if i < 3 else 0))
            rows.append((day, "w", i, 500 if i in bad else 200, '{"value":[%s]}' % body))
        return spark.createDataFrame(rows, columns)

    folder = fresh_dir(spark, "kept")
    run = lambda n: tables.inventory_catch_up(spark, pages(n, "w").drop("workspace_id"), pages(n, "d", (0, 2)), pages(n, "r"), folder)
    log = lambda df: sorted((r["snapshot_at"].day, r["table_name"], r["rejected"], r["written"], r["stored_rows"]) for r in df.collect())
    first = log(run(1))
    assert first == [(1, "dataset_list", 1, False, 0), (1, "report_list", 0, False, 0), (1, "workspace_list", 0, False, 0)]
    assert tables.kept_list(spark, folder, "dataset_list") is None
    third = log(run(3))
    assert third == first + [(d, n, int(d == 3 and n == "dataset_list"), d == 2, 1) for d in (2, 3)
                             for n in ("dataset_list", "report_list", "workspace_list")]
    assert log(run(3)) == third
    assert [r["datasetId"] for r in tables.kept_list(spark, folder, "dataset_list").collect()] == ["d0"]
    assert log(run(4))[-3:] == [(4, n, 0, True, 0) for n in ("dataset_list", "report_list", "workspace_list")]
    assert tables.kept_list(spark, folder, "report_list").count() == 0


def test_catch_up_with_a_snapshot_that_lands_late(spark):
    import datetime as dt

    def pages(days, bad=()):  # made-up landed answers; each day lists as many items as its number
        item = '{"id":"%d","name":"n","webUrl":"https://h/groups/w/x","reportType":"PowerBIReport"}'
        rows = [(dt.datetime(2026, 6, d, 2, 0), "w", d, 500 if d in bad else 200, '{"value":[%s]}' % ",".join(item % k for k in range(d))) for d in days]
        return spark.createDataFrame(rows, "snapshot_at timestamp, workspace_id string, seq bigint, status_code int, body string")

    folder = fresh_dir(spark, "kept")

    def run(*days):
        log = tables.inventory_catch_up(spark, pages(days), pages(days, bad=(3,)), pages(days), folder).where("table_name = 'report_list'")
        return [(r.snapshot_at.day, r.written, r.stored_rows) for r in log.orderBy("snapshot_at").collect()]

    assert run(1, 3) == [(1, True, 1), (3, False, 1)]
    assert run(1, 2, 3) == [(1, True, 1), (2, True, 2), (3, False, 1)]
    assert tables.kept_list(spark, folder, "report_list").count() == 2
    assert run(1, 2, 3, 5)[-1] == (5, True, 5)
    assert run(1, 2, 3, 4, 5)[-2:] == [(4, False, 5), (5, True, 5)]
    assert tables.kept_list(spark, folder, "report_list").count() == 5
