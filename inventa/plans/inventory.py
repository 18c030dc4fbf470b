"""Inventory lists built from landed workspace, dataset and report responses.

A snapshot's responses are filtered at the scan, parsed with narrow schemas,
de-duplicated by ``seq`` on the parsed form and unnested.  The lists keep the
column orders of the stored inventory tables; every column is a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.functions.text import endpoint_url, url_segment
from inventa.plans import sqltext as _q
from inventa.operators.envelope import envelope_unnest, response_rejects, usable_payloads
from inventa.operators.relational import last_value_by_key, union_records
from inventa.sources.json_records import json_records_scan
from inventa.sources.landed import at_snapshot, read_table, resolve_snapshot

PAGE_KEYS = ("workspace_id", "seq")


def workspace_items(workspace_pages: DataFrame, snapshot=None, dedup: bool = True) -> DataFrame:
    """seq, pos, id, name of every listed workspace of the snapshot."""
    pages = at_snapshot(workspace_pages.select("snapshot_at", "seq", "status_code", "body"), snapshot)
    return envelope_unnest(pages, schemas.WORKSPACE_ITEM, ("seq",), dedup=dedup)


def child_items(pages: DataFrame, item_schema, snapshot=None, dedup: bool = True) -> DataFrame:
    """workspace_id, seq, pos and item fields of dataset or report pages of a snapshot."""
    cols = pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body")
    return envelope_unnest(at_snapshot(cols, snapshot), item_schema, PAGE_KEYS, dedup=dedup)


def dataset_items(dataset_pages: DataFrame, snapshot=None, dedup: bool = True) -> DataFrame:
    return child_items(dataset_pages, schemas.DATASET_ITEM, snapshot, dedup)


def report_items(report_pages: DataFrame, snapshot=None, dedup: bool = True) -> DataFrame:
    return child_items(report_pages, schemas.REPORT_ITEM, snapshot, dedup)


def workspace_list(workspace_pages: DataFrame, snapshot=None) -> DataFrame:
    """Every listed workspace as landed: no filter and no de-duplication of ids."""
    items = workspace_items(workspace_pages, snapshot)
    return items.select(F.col("id").alias("workspaceId"), F.col("name").alias("workspaceName"))


def datasets_to_list(items: DataFrame) -> DataFrame:
    """Dataset items with a web URL; the workspace id is read from that URL."""
    return items.where(F.col("webUrl").isNotNull()).select(
        "createdDate",
        F.col("id").alias("datasetId"),
        F.col("name").alias("datasetName"),
        "webUrl",
        url_segment("webUrl").alias("workspaceId"),
    )


def dataset_list(dataset_pages: DataFrame, snapshot=None) -> DataFrame:
    return datasets_to_list(dataset_items(dataset_pages, snapshot))


def reports_to_list(items: DataFrame) -> DataFrame:
    """Interactive reports only (exact ``PowerBIReport``); no URL filter."""
    return items.where(F.col("reportType") == F.lit("PowerBIReport")).select(
        F.col("id").alias("reportId"),
        F.col("name").alias("reportName"),
        "webUrl",
        "datasetId",
        url_segment("webUrl").alias("workspaceId"),
    )


def report_list(report_pages: DataFrame, snapshot=None) -> DataFrame:
    return reports_to_list(report_items(report_pages, snapshot))


def distinct_workspaces(workspace_pages: DataFrame, snapshot=None) -> DataFrame:
    """One row per workspace id; the name of its last listing by (seq, pos) wins."""
    items = workspace_items(workspace_pages, snapshot, dedup=False)
    last = last_value_by_key(items, "id", ["name"], ["seq", "pos"])
    return last.select(F.col("id").alias("workspaceId"), F.col("name").alias("workspaceName"))


def child_fetch_requests(workspace_pages: DataFrame, snapshot=None) -> DataFrame:
    """Two GET requests per distinct workspace id: its datasets and its reports."""
    ids = (
        workspace_items(workspace_pages, snapshot, dedup=False)
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("workspaceId"))
        .distinct()
    )
    kinds = F.explode(F.array(F.lit("datasets"), F.lit("reports"))).alias("kind")
    return ids.select("workspaceId", kinds).select(
        "workspaceId",
        F.lit("GET").alias("method"),
        endpoint_url("groups/{w}/{k}", w="workspaceId", k="kind").alias("url"),
        F.lit(None).cast("string").alias("body"),
    )


def union_children(dataset_pages: DataFrame, report_pages: DataFrame, snapshot=None) -> DataFrame:
    """All dataset and report items of a snapshot in one table, matched by field name."""
    ds = dataset_items(dataset_pages, snapshot).select(
        F.lit("dataset").alias("kind"),
        F.col("workspace_id").alias("parent_workspace_id"),
        "id",
        "name",
        "webUrl",
        "createdDate",
    )
    rp = report_items(report_pages, snapshot).select(
        F.lit("report").alias("kind"),
        F.col("workspace_id").alias("parent_workspace_id"),
        "id",
        "name",
        "webUrl",
        "datasetId",
        "reportType",
    )
    return union_records(ds, rp).select(
        "kind", "parent_workspace_id", "id", "name", "webUrl", "createdDate", "datasetId", "reportType"
    )


def first_children(dataset_pages: DataFrame, report_pages: DataFrame, snapshot=None) -> DataFrame:
    """Draft inventory: the first item of each workspace's first usable response.

    The item is picked before filtering, so a dropped first item has no
    replacement.
    """

    def first_item(pages, item_schema):
        cols = at_snapshot(pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body"), snapshot)
        payloads = usable_payloads(cols, item_schema, PAGE_KEYS, dedup=False, error_key_allowed=True)
        first = payloads.groupBy("workspace_id").agg(F.min(F.struct("seq", F.get("value", 0).alias("item"))).alias("f"))
        return first.select(F.col("workspace_id").alias("parentWorkspaceId"), "f.item.*")

    ds = first_item(dataset_pages, schemas.DATASET_ITEM)
    ds = ds.where(F.col("webUrl").isNotNull()).select(
        F.lit("dataset").alias("kind"), "parentWorkspaceId", "id", "name", "webUrl", "createdDate",
        F.lit(None).cast("string").alias("datasetId"),
    )
    rp = first_item(report_pages, schemas.REPORT_ITEM)
    rp = rp.where(F.col("reportType") == F.lit("PowerBIReport")).select(
        F.lit("report").alias("kind"), "parentWorkspaceId", "id", "name", "webUrl",
        F.lit(None).cast("string").alias("createdDate"), "datasetId",
    )
    return ds.unionByName(rp).withColumn("workspaceId", url_segment("webUrl"))


def all_dataset_items(dataset_pages: DataFrame) -> DataFrame:
    """Typed items of every usable dataset response of all snapshots."""
    cols = dataset_pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body")
    return envelope_unnest(cols, schemas.DATASET_ITEM, ("snapshot_at", "workspace_id", "seq"))


def dataset_rejects(dataset_pages: DataFrame) -> DataFrame:
    cols = dataset_pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body")
    return response_rejects(cols, ("snapshot_at", "workspace_id", "seq"))


# Entry points over a folder of landed tables.

def workspace_list_job(spark: SparkSession, root: str) -> DataFrame:
    return workspace_list(read_table(spark, root, "workspace_pages"))


def dataset_list_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_list(read_table(spark, root, "dataset_pages"))


def report_list_job(spark: SparkSession, root: str) -> DataFrame:
    return report_list(read_table(spark, root, "report_pages"))


def distinct_workspaces_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_workspaces(read_table(spark, root, "workspace_pages"))


def child_fetch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return child_fetch_requests(read_table(spark, root, "workspace_pages"))


def envelope_unnest_job(spark: SparkSession, root: str) -> DataFrame:
    """Unnests every dataset response; unusable ones are written to a rejects table first."""
    from inventa.plans.tables import create_database, table_overwrite

    pages = read_table(spark, root, "dataset_pages")
    db = create_database(spark)
    table_overwrite(dataset_rejects(pages), f"{db}.dataset_rejects")
    return all_dataset_items(pages)


def response_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_rejects(read_table(spark, root, "dataset_pages"))


def json_records_scan_job(spark: SparkSession, root: str) -> DataFrame:
    bodies = read_table(spark, root, "schedule_bodies")
    return json_records_scan(bodies, schemas.SCHEDULE_RECORD, ("dataset_id", "seq"))


def union_records_job(spark: SparkSession, root: str) -> DataFrame:
    ds = read_table(spark, root, "dataset_pages")
    return union_children(ds, read_table(spark, root, "report_pages"), resolve_snapshot(ds))


def first_child_per_workspace_job(spark: SparkSession, root: str) -> DataFrame:
    ds = read_table(spark, root, "dataset_pages")
    return first_children(ds, read_table(spark, root, "report_pages"), resolve_snapshot(ds))


# Reference SQL (DuckDB) stating what the inventory lists return.

_WS = _q.snapshot_items("workspace_pages", _q.WORKSPACE_FIELDS, "seq")
_DS = _q.snapshot_items("dataset_pages", _q.DATASET_FIELDS, "workspace_id, seq")
_RP = _q.snapshot_items("report_pages", _q.REPORT_FIELDS, "workspace_id, seq")

WORKSPACE_LIST_SQL = f'SELECT id AS "workspaceId", name AS "workspaceName" FROM ({_WS}) i'

DATASET_LIST_SQL = f"""SELECT "createdDate", id AS "datasetId", name AS "datasetName", "webUrl",
  {_q.url_piece('"webUrl"')} AS "workspaceId" FROM ({_DS}) i WHERE "webUrl" IS NOT NULL"""

REPORT_LIST_SQL = f"""SELECT id AS "reportId", name AS "reportName", "webUrl", "datasetId",
  {_q.url_piece('"webUrl"')} AS "workspaceId" FROM ({_RP}) i WHERE "reportType" = 'PowerBIReport'"""

DISTINCT_WORKSPACES_SQL = f"""SELECT id AS "workspaceId", arg_max_null(name, seq * 1000000 + pos) AS "workspaceName"
  FROM ({_WS}) i WHERE id IS NOT NULL GROUP BY id"""

CHILD_FETCH_REQUESTS_SQL = f"""SELECT w AS "workspaceId", 'GET' AS method, 'groups/' || w || '/' || k AS url, NULL::VARCHAR AS body
  FROM (SELECT DISTINCT id AS w FROM ({_WS}) i WHERE id IS NOT NULL) d, (VALUES ('datasets'), ('reports')) v(k)"""

UNION_RECORDS_SQL = f"""SELECT 'dataset' AS kind, workspace_id AS parent_workspace_id, id, name, "webUrl", "createdDate",
  NULL::VARCHAR AS "datasetId", NULL::VARCHAR AS "reportType" FROM ({_DS}) d
  UNION ALL SELECT 'report', workspace_id, id, name, "webUrl", NULL, "datasetId", "reportType" FROM ({_RP}) r"""

ENVELOPE_UNNEST_SQL = f"""SELECT snapshot_at, workspace_id, seq, pos::INTEGER AS pos, id, name, "createdDate", "webUrl", "isRefreshable"
  FROM ({_q.items(_q.usable('dataset_pages'), 'snapshot_at, workspace_id, seq', _q.DATASET_FIELDS)}) i"""

RESPONSE_REJECTS_SQL = """SELECT snapshot_at, workspace_id, seq, status_code, CASE
    WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_status'
    WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty_body'
    WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'malformed'
    WHEN json_exists(body, '$.error') THEN 'error_body' END AS reason
  FROM (SELECT DISTINCT ON (seq) * FROM dataset_pages) d WHERE reason IS NOT NULL"""

JSON_RECORDS_SCAN_SQL = f"""SELECT dataset_id, seq, from_json(j->'days', '["VARCHAR"]') AS days, from_json(j->'times', '["VARCHAR"]') AS times,
  CASE json_type(j->'enabled') WHEN 'BOOLEAN' THEN (j->>'enabled')::BOOLEAN END AS enabled,
  j->>'localTimeZoneId' AS "localTimeZoneId", j->>'notifyOption' AS "notifyOption"
  FROM ({_q.usable('schedule_bodies', error_key_allowed=True)}) u"""

FIRST_CHILD_PER_WORKSPACE_SQL = f"""WITH d AS (
    SELECT workspace_id, arg_min(j, seq) AS j FROM ({_q.usable('dataset_pages', _q.latest('dataset_pages'), dedup=False, error_key_allowed=True)}) u
    GROUP BY workspace_id),
  r AS (
    SELECT workspace_id, arg_min(j, seq) AS j FROM ({_q.usable('report_pages', _q.latest('report_pages'), dedup=False, error_key_allowed=True)}) u
    GROUP BY workspace_id)
  SELECT 'dataset' AS kind, workspace_id AS "parentWorkspaceId", it->>'id' AS id, it->>'name' AS name, it->>'webUrl' AS "webUrl",
    it->>'createdDate' AS "createdDate", NULL::VARCHAR AS "datasetId", {_q.url_piece("it->>'webUrl'")} AS "workspaceId"
  FROM (SELECT workspace_id, j->'value'->0 AS it FROM d) x WHERE it IS NOT NULL AND it->>'webUrl' IS NOT NULL
  UNION ALL
  SELECT 'report', workspace_id, it->>'id', it->>'name', it->>'webUrl', NULL, it->>'datasetId', {_q.url_piece("it->>'webUrl'")}
  FROM (SELECT workspace_id, j->'value'->0 AS it FROM r) x WHERE it->>'reportType' = 'PowerBIReport'"""
