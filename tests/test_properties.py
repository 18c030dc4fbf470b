"""Properties: unnesting undoes wrapping, results ignore partitioning, and plans stay JVM-side."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inventa import schemas
from inventa.operators.envelope import envelope_unnest
from inventa.plans import analysis, history, inventory, provisioning, refresh, tables

text = st.one_of(st.none(), st.text(max_size=12))
record = st.fixed_dictionaries(
    {}, optional={"id": text, "name": text, "createdDate": text, "webUrl": text, "isRefreshable": st.one_of(st.none(), st.booleans())}
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=st.lists(st.lists(record, max_size=6), max_size=6), parts=st.integers(1, 5))
def test_unnesting_wrapped_records_gives_them_back(spark, pages, parts):
    rows = [(i + 1, 200, json.dumps({"value": page, "@odata.context": "x"})) for i, page in enumerate(pages)]
    responses = spark.createDataFrame(rows, "seq bigint, status_code int, body string").repartition(parts)
    got = envelope_unnest(responses, schemas.DATASET_ITEM).collect()
    fields = schemas.DATASET_ITEM.fieldNames()
    want = sorted((i + 1, pos, *[r.get(f) for f in fields]) for i, page in enumerate(pages) for pos, r in enumerate(page))
    assert sorted(tuple(r) for r in got) == want


def test_results_do_not_depend_on_partitioning(spark, roots):
    root = roots["sf0.001"]
    pages = spark.read.parquet(f"{root}/dataset_pages.parquet")
    a = inventory.dataset_list(pages).collect()
    b = inventory.dataset_list(pages.repartition(7, "seq")).collect()
    c = inventory.dataset_list(pages.repartition(3).union(pages.limit(0))).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b)) == Counter(map(tuple, c))


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_batch_jobs_run_no_python_and_push_snapshot_filters(spark, roots):
    root = roots["sf0.001"]
    jobs = [
        inventory.dataset_list_job, inventory.report_list_job, inventory.workspace_list_job,
        analysis.asset_catalog_job, analysis.report_lineage_job, refresh.refresh_outcome_job,
        refresh.refresh_requests_job, history.refresh_error_messages_job, history.peak_refresh_concurrency_job,
        provisioning.missing_grants_job, provisioning.capacity_assignment_requests_job,
    ]
    for job in jobs:
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
    plan = _plan(inventory.dataset_list_job(spark, root))
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[: pushed.index("]")]
    assert "EqualTo(snapshot_at," in pushed and "GreaterThanOrEqual(status_code,200)" in pushed
    assert "ReadSchema: struct<snapshot_at:timestamp,seq:bigint,status_code:int,body:string>" in plan
    assert _plan(tables.workspace_links_job(spark, root)).count("from_json(") == 1


def test_each_body_is_parsed_once(spark, roots):
    root = roots["sf0.001"]
    for job in (inventory.dataset_list_job, inventory.report_list_job, provisioning.created_workspace_ids_job):
        assert _plan(job(spark, root)).count("from_json(") == 1, job.__name__
    assert "from_json(" in _plan(refresh.latest_refresh_job(spark, root))
