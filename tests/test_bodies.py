"""Hand-made response bodies, each odd in one way."""

from pyspark.sql import functions as F

from inventa.plans import history, inventory
from inventa.plans.usage import USAGE_COST_BY_DAY_SQL, usage_cost_by_day, usage_cost_by_day_job
from tests.oracle import assert_same

GOOD = '{"id":"a","name":"n","webUrl":"https://h/groups/w/datasets/a","isRefreshable":true}'


def pages(spark, bodies):
    rows = [(i, "w", 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq long, workspace_id string, status_code int, body string")
    return df.withColumn("snapshot_at", F.timestamp_seconds(F.lit(0))).withColumn("fetched_at", F.col("snapshot_at"))


def test_strict_bodies(spark):
    bodies = [
        '{"value":[%s]}' % GOOD, '{"value":[%s]} x' % GOOD, "{'value':[]}", '{"error":null,"value":[%s]}' % GOOD, '{"value":[]},{"value":[]}',
        '{"value":[{"id":5,"name":"n","isRefreshable":"yes"}]}', '{"value":["text",%s]}' % GOOD, "", "null", "{}", '{"value":{"id":"a"}}', "[]",
    ]
    df = pages(spark, bodies)
    items = {(r.seq, r.pos): (r.id, r.name, r.isRefreshable) for r in inventory.all_dataset_items(df).collect()}
    good = ("a", "n", True)
    assert items == {(0, 0): good, (5, 0): (None, "n", None), (6, 0): (None, None, None), (6, 1): good}
    rejects = {r.seq: r.reason for r in inventory.dataset_rejects(df).collect()}
    assert rejects == {1: "malformed", 2: "malformed", 3: "error_body", 4: "malformed", 7: "empty_body", 8: "malformed", 11: "malformed"}


def test_repeated_names_are_valid(spark):
    bodies = [
        '{"value":[%s],"x":1,"x":2}' % GOOD, '{"value":[{"id":"b","k":1,"k":2},{"id":5,"name":"n","k":1,"k":2}],"x":1,"x":2}',
        '{"value":[%s]}],{"x":1}' % GOOD, '{"value":[%s]}},{"x":1}' % GOOD, '{"value":"[{}]"}', '{"value":[{"id":"c\\"d\'","isRefreshable":1}]}',
        '{"value":[{"id":"tab\there"}]}',
    ]
    df = pages(spark, bodies)
    items = [(r.seq, r.id, r.name, r.isRefreshable) for r in inventory.all_dataset_items(df).orderBy("seq", "pos").collect()]
    assert items == [(0, "a", "n", True), (1, "b", None, None), (1, None, "n", None), (5, "c\"d'", None, None)]
    assert {r.seq: r.reason for r in inventory.dataset_rejects(df).collect()} == {2: "malformed", 3: "malformed", 6: "malformed"}


def test_first_item_may_come_with_an_error_key(spark):
    df = pages(spark, ['{"error":{"code":"Partial"},"value":[%s]}' % GOOD, '{"value":[%s]}' % GOOD.replace('"a"', '"b"')])
    rows = inventory.first_children(df, df.limit(0)).collect()
    assert [r.id for r in rows] == ["a"]


def test_refreshes_that_end_at_midnight_do_not_count_for_the_next_day(spark):
    rows = [("2026-05-01T23:00:00Z", "2026-05-02T00:00:00Z")] * 3
    out = history.peak_concurrency(spark.createDataFrame(rows, "startTime string, endTime string")).collect()
    assert [(str(r.refresh_day), r.peak) for r in out] == [("2026-05-01", 3)]


def test_only_finite_numbers_are_costs(spark):
    costs = ["2.5", "-1", '"NaN"', '"2.5"', "null", "{}", '"Infinity"']
    records = ",".join('{"name":"%d","properties":{"date":"2026-05-01T00:00:00Z","cost":%s}}' % x for x in enumerate(costs))
    page = spark.createDataFrame([("s", 1, 200, '{"value":[%s]}' % records)], "subscription_id string, seq long, status_code int, body string")
    assert [(r.records, r.cost, r.month_to_date) for r in usage_cost_by_day(page).collect()] == [(7, 1.5, 1.5)]


def test_usage_cost(spark, roots):
    for root in roots.values():
        assert_same(usage_cost_by_day_job(spark, root), root, USAGE_COST_BY_DAY_SQL)
