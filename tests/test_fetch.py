"""Fan-out fetching against recorded answers written by Spark (no network)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from inventa.plans import fetching
from inventa.sources.fetch import fanout_fetch, land_responses
from tests.recorded_transport import RecordedTransport, record_answers


def _recorded(spark, rows):
    root = tempfile.mkdtemp(prefix="run-") + "/answers"
    answers = spark.createDataFrame(rows, "method string, url string, status_code int, body string")
    record_answers(answers, root)
    return RecordedTransport(root)


def test_round_trip_of_recorded_answers(spark):
    # Made-up answers for the test; the 500 row and the NULL body are odd on purpose.
    rows = [("GET", f"groups/w{i}/datasets", 200, f'{{"value":[{{"id":"d{i}"}}]}}') for i in range(40)]
    rows += [("GET", "groups/bad/datasets", 500, '{"error":{"code":"x","message":"boom"}}'), ("GET", "groups/none/datasets", 202, None)]
    transport = _recorded(spark, rows)
    requests = spark.createDataFrame(
        [(f"w{i}", "GET", f"groups/w{i}/datasets", None) for i in range(40)]
        + [("bad", "GET", "groups/bad/datasets", None), ("none", "GET", "groups/none/datasets", None),
           ("missing", "GET", "groups/missing/datasets", None), ("nourl", "GET", None, None)],
        "workspaceId string, method string, url string, body string",
    )
    out = land_responses(fanout_fetch(requests, transport, concurrency=4), tempfile.mkdtemp(prefix="run-") + "/landed")
    got = {r["workspaceId"]: (r["status_code"], r["body"]) for r in out.collect()}
    assert len(got) == 43 and out.count() == 43
    for i in range(40):
        assert got[f"w{i}"] == (200, f'{{"value":[{{"id":"d{i}"}}]}}')
    assert got["bad"][0] == 500 and got["none"] == (202, None)
    assert got["missing"][0] == 404 and "nourl" not in got
    assert out.select("seq").distinct().count() == 43


def test_only_get_is_sent(spark):
    transport = _recorded(spark, [("GET", "apps", 200, '{"value":[]}')])
    requests = spark.createDataFrame([("x", "POST", "groups", '{"name":"n"}')], "k string, method string, url string, body string")
    with pytest.raises(Exception, match="only GET"):
        fanout_fetch(requests, transport, concurrency=1).collect()


def test_app_list_and_usage_scan(spark):
    # Made-up app list and usage answers for the test.
    transport = _recorded(spark, [
        ("GET", "apps", 200, '{"@odata.context":"x","value":[{"id":"a1","name":"Sales"},{"id":"a2","description":"d"}]}'),
        ("GET", "subscriptions/s1/providers/Microsoft.Consumption/usageDetails?api-version=2024-08-01", 200, '{"value":[]}'),
    ])
    apps = fetching.app_list(fanout_fetch(fetching.app_requests(spark), transport, concurrency=1))
    assert sorted((r["id"], r["name"]) for r in apps.collect()) == [("a1", "Sales"), ("a2", None)]
    subs = spark.createDataFrame([("s1",), ("s1",), ("s2",), (None,)], "subscriptionId string")
    usage = fetching.usage_details_scan(subs, transport, "2024-08-01", concurrency=2)
    got = {r["subscriptionId"]: r["status_code"] for r in usage.collect()}
    assert got == {"s1": 200, "s2": 404}
    assert usage.where(F.col("subscriptionId") == "s1").first()["body"] == '{"value":[]}'


def _inventory_answers(bad: bool):
    # made-up service answers for the test
    rows = [
        ("GET", "groups", 200, '{"value":[{"id":"w1","name":"Sales"},{"id":"w2","name":"Ops"},{"id":"w1","name":"Sales 2"}]}'),
        ("GET", "groups/w1/datasets", 200,
         '{"value":[{"id":"d1","name":"Orders","webUrl":"https://app.bi.example/groups/w1/datasets/d1"},{"id":"d2","name":"x"}]}'),
        ("GET", "groups/w1/reports", 200,
         '{"value":[{"id":"r1","name":"Board","reportType":"PowerBIReport","datasetId":"d1","webUrl":"https://app.bi.example/groups/w1/reports/r1"},'
         '{"id":"r2","reportType":"PaginatedReport"}]}'),
        ("GET", "groups/w2/reports", 200, '{"value":[]}'),
    ]
    rows.append(("GET", "groups/w2/datasets", 500, '{"error":{"code":"x","message":"down"}}') if bad
                else ("GET", "groups/w2/datasets", 200, '{}'))
    return rows


def test_fetch_inventory_without_database_writes_nothing(spark):
    import datetime as dt

    from inventa.plans.fetching import fetch_inventory

    transport = _recorded(spark, _inventory_answers(bad=False))
    landing = tempfile.mkdtemp(prefix="run-") + "/landed"
    ws, ds, rp = fetch_inventory(spark, transport, landing, snapshot_at=dt.datetime(2026, 6, 1, 2, 0), concurrency=3)
    assert sorted(tuple(r) for r in ws.collect()) == [("w1", "Sales"), ("w1", "Sales 2"), ("w2", "Ops")]
    assert [tuple(r) for r in ds.collect()] == [(None, "d1", "Orders", "https://app.bi.example/groups/w1/datasets/d1", "w1")]
    assert [(r["reportId"], r["workspaceId"]) for r in rp.collect()] == [("r1", "w1")]
    sent = spark.read.parquet(f"{landing}/child_pages")
    assert sent.count() == 4 and sent.select("url").distinct().count() == 4


@pytest.mark.parametrize("bad", [False, True])
def test_fetch_inventory_into_tables_all_or_nothing(spark, bad):
    from inventa.plans.fetching import fetch_inventory
    from inventa.plans.tables import create_database

    transport = _recorded(spark, _inventory_answers(bad=bad))
    db = create_database(spark)
    summary = {r["table_name"]: r for r in fetch_inventory(spark, transport, tempfile.mkdtemp(prefix="run-"), db).collect()}
    assert summary["dataset_list"]["rejected"] == (1 if bad else 0)
    assert all(r["written"] == (not bad) for r in summary.values())
    assert spark.catalog.tableExists(f"{db}.dataset_list") == (not bad)


def test_fetch_refresh_properties_for_every_dataset(spark):
    from inventa.plans.fetching import fetch_refresh_properties

    # made-up service answers for the test; d2's schedule answer is a 404 and d3 has no answers at all
    transport = _recorded(spark, [
        ("GET", "groups/w1/datasets/d1/refreshSchedule", 200, '{"days":["Monday","Friday"],"times":["07:00"],"enabled":true}'),
        ("GET", "groups/w1/datasets/d1/refreshes?$top=1", 200,
         '{"value":[{"requestId":"q","refreshType":"Scheduled","startTime":"2026-06-01T07:00:00Z","endTime":"2026-06-01T07:05:00Z","status":"Completed"}]}'),
        ("GET", "groups/w1/datasets/d2/refreshSchedule", 404, '{"error":{"code":"ItemNotFound","message":"no"}}'),
        ("GET", "groups/w1/datasets/d2/refreshes?$top=1", 200, '{"value":[]}'),
    ])
    datasets = spark.createDataFrame(
        [("w1", "d1"), ("w1", "d2"), ("w2", "d3"), ("w1", "d1"), ("", "d4"), (None, "d5")], "workspaceId string, datasetId string"
    )
    out = {r["datasetId"]: r for r in fetch_refresh_properties(datasets, transport, tempfile.mkdtemp(prefix="run-"), 2).collect()}
    assert set(out) == {"d1", "d2", "d3", "d4", "d5"}
    assert (out["d1"]["days"], out["d1"]["times"], out["d1"]["status"]) == ("Monday, Friday", "07:00", "Completed")
    assert out["d2"]["days"] is None and out["d2"]["status"] is None
    assert out["d3"]["workspaceId"] == "w2" and out["d3"]["startTime"] is None


def test_http_transport_waits_as_asked():
    from inventa.sources.fetch import HttpTransport

    transport = HttpTransport("https://api.example/v1.0/", backoff=2.0)
    assert transport._wait(0, "7") == 7.0
    assert 0.5 <= transport._wait(0, None) <= 1.5
    assert 1.0 <= transport._wait(1, "soon") <= 3.0
