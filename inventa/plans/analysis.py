"""Questions about one inventory snapshot: counts, orphans, duplicates, lineage.

All matching is exact text unless a job says otherwise.  Joins are equi-joins
on keys that were de-duplicated first, so a hot key carries one row per
distinct value rather than all of its listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.functions.text import url_segment
from inventa.operators.envelope import usable_payloads
from inventa.operators.graph import connected_components
from inventa.operators.relational import last_value_by_key, own_shuffle, text_key
from inventa.plans import sqltext as _q
from inventa.plans.inventory import (
    DATASET_LIST_SQL,
    DISTINCT_WORKSPACES_SQL,
    PAGE_KEYS,
    REPORT_LIST_SQL,
    WORKSPACE_LIST_SQL,
    dataset_items,
    datasets_to_list,
    distinct_workspaces,
    report_items,
    reports_to_list,
    workspace_list,
)
from inventa.plans.refresh import LATEST_REFRESH_SQL, REFRESH_SCHEDULE_SQL, latest_refresh, refresh_schedule
from inventa.sources.landed import at_snapshot, latest_snapshots, read_table, resolve_snapshot, snapshot_literal


class Snapshot:
    """The landed inventory tables of one snapshot (default the latest)."""

    def __init__(self, spark: SparkSession, root: str, snapshot=None):
        self.spark = spark
        self.root = root
        self.workspace_pages = read_table(spark, root, "workspace_pages")
        self.dataset_pages = read_table(spark, root, "dataset_pages")
        self.report_pages = read_table(spark, root, "report_pages")
        self.at = resolve_snapshot(self.workspace_pages, snapshot)

    def workspaces(self) -> DataFrame:
        return distinct_workspaces(self.workspace_pages, self.at)

    def dataset_items(self, dedup: bool = True) -> DataFrame:
        return dataset_items(self.dataset_pages, self.at, dedup)

    def report_items(self, dedup: bool = True) -> DataFrame:
        return report_items(self.report_pages, self.at, dedup)

    def dataset_list(self, dedup: bool = True) -> DataFrame:
        """The snapshot's dataset list; ``dedup=False`` skips dropping re-landed responses,
        for consumers that ignore repeats (distinct counts, per-key picks)."""
        return datasets_to_list(self.dataset_items(dedup))

    def report_list(self, dedup: bool = True) -> DataFrame:
        return reports_to_list(self.report_items(dedup))


def asset_counts(s: Snapshot) -> DataFrame:
    ds = s.dataset_list(dedup=False).where(F.col("workspaceId").isNotNull()).groupBy("workspaceId").agg(
        F.countDistinct("datasetId").alias("dataset_count")
    )
    rp = s.report_list(dedup=False).where(F.col("workspaceId").isNotNull()).groupBy("workspaceId").agg(
        F.countDistinct("reportId").alias("report_count")
    )
    out = s.workspaces().join(ds, "workspaceId", "left").join(rp, "workspaceId", "left")
    return out.select(
        "workspaceId", "workspaceName",
        F.coalesce("dataset_count", F.lit(0)).alias("dataset_count"),
        F.coalesce("report_count", F.lit(0)).alias("report_count"),
    )


def orphan_reports(s: Snapshot) -> DataFrame:
    listed = s.dataset_items(dedup=False).where(F.col("id").isNotNull()).select(F.col("id").alias("datasetId")).distinct()
    reports = s.report_list().where(F.col("datasetId").isNotNull())
    return reports.join(own_shuffle(listed), "datasetId", "left_anti").select("reportId", "reportName", "datasetId", "workspaceId")


def unused_datasets(s: Snapshot) -> DataFrame:
    used = s.report_items(dedup=False).where(F.col("datasetId").isNotNull()).select("datasetId").distinct()
    ds = s.dataset_list(dedup=False).where(F.col("datasetId").isNotNull())
    one = ds.groupBy("datasetId").agg(F.min(F.struct("datasetName", "workspaceId", "createdDate")).alias("d"))
    return one.join(used, "datasetId", "left_anti").select("datasetId", "d.datasetName", "d.workspaceId", "d.createdDate")


def _fetched_without_items(pages: DataFrame, item_schema, at) -> DataFrame:
    cols = at_snapshot(pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body"), at)
    p = usable_payloads(cols, item_schema, PAGE_KEYS, dedup=False)
    n = p.groupBy("workspace_id").agg(F.sum(F.size(F.coalesce("value", F.array()))).alias("n"))
    return n.where(F.col("n") == 0).select(F.col("workspace_id").alias("workspaceId"))


def empty_workspaces(s: Snapshot) -> DataFrame:
    no_ds = _fetched_without_items(s.dataset_pages, schemas.DATASET_ITEM, s.at)
    no_rp = _fetched_without_items(s.report_pages, schemas.REPORT_ITEM, s.at)
    return s.workspaces().join(no_ds, "workspaceId", "left_semi").join(no_rp, "workspaceId", "left_semi")


def duplicate_names(s: Snapshot) -> DataFrame:
    w = s.workspaces().select("workspaceId", text_key("workspaceName").alias("name")).where(
        F.col("name").isNotNull() & (F.col("name") != "")
    )
    g = w.groupBy("name").agg(
        F.countDistinct("workspaceId").alias("workspace_count"),
        F.array_sort(F.collect_set("workspaceId")).alias("workspace_ids"),
    )
    return g.where(F.col("workspace_count") >= 2)


def cross_workspace(s: Snapshot) -> DataFrame:
    homes = s.dataset_items(dedup=False).select(
        F.col("id").alias("datasetId"), F.col("workspace_id").alias("datasetWorkspaceId")
    ).distinct()
    reports = s.report_items(dedup=False).select(
        F.col("id").alias("reportId"), F.col("workspace_id").alias("reportWorkspaceId"), "datasetId"
    ).where(F.col("datasetId").isNotNull()).distinct()
    j = reports.join(homes, "datasetId").where(F.col("reportWorkspaceId") != F.col("datasetWorkspaceId"))
    return j.select("reportId", "reportWorkspaceId", "datasetId", "datasetWorkspaceId")


def url_mismatch(s: Snapshot) -> DataFrame:
    d = s.dataset_items(dedup=False).select(
        F.col("id").alias("datasetId"),
        F.col("workspace_id").alias("listedWorkspaceId"),
        url_segment("webUrl").alias("urlWorkspaceId"),
    )
    return d.where(F.col("urlWorkspaceId").isNotNull() & (F.col("urlWorkspaceId") != F.col("listedWorkspaceId"))).distinct()


def dataset_names(s: Snapshot) -> DataFrame:
    """datasetId with the name of its last listing by (seq, pos)."""
    last = last_value_by_key(s.dataset_items(dedup=False), "id", ["name"], ["seq", "pos"])
    return last.select(F.col("id").alias("datasetId"), F.col("name").alias("datasetName"))


def report_lineage(s: Snapshot) -> DataFrame:
    names = own_shuffle(s.workspaces())
    return s.report_list().join(own_shuffle(dataset_names(s)), "datasetId", "left").join(names, "workspaceId", "left").select(
        "reportId", "reportName", "webUrl", "datasetId", "workspaceId", "datasetName", "workspaceName"
    )


def asset_catalog(s: Snapshot, schedule_bodies: DataFrame, refresh_history: DataFrame) -> DataFrame:
    ds = s.dataset_list(dedup=False).where(F.col("datasetId").isNotNull())
    one = ds.groupBy("datasetId").agg(F.min(F.struct("workspaceId", "datasetName")).alias("d")).select(
        "datasetId", "d.workspaceId", "d.datasetName"
    )
    reports = s.report_list(dedup=False).where(F.col("datasetId").isNotNull()).groupBy("datasetId").agg(
        F.countDistinct("reportId").alias("report_count")
    )
    sched = refresh_schedule(schedule_bodies)
    latest = latest_refresh(refresh_history).select(
        F.col("dataset_id").alias("datasetId"), F.col("status").alias("last_status"), F.col("startTime").alias("last_start")
    )
    out = (
        one.join(own_shuffle(s.workspaces()), "workspaceId", "left")
        .join(reports, "datasetId", "left")
        .join(sched, "datasetId", "left")
        .join(latest, "datasetId", "left")
    )
    return out.select(
        "datasetId", "datasetName", "workspaceId", "workspaceName",
        F.coalesce("report_count", F.lit(0)).alias("report_count"),
        "days", "times", "last_status", "last_start",
    )


def inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and renamed assets between the two latest snapshots."""
    ws_pages = read_table(spark, root, "workspace_pages")
    snaps = latest_snapshots(ws_pages, 2)
    if len(snaps) < 2:
        snaps = snaps + snaps
    new, old = snaps[0], snaps[1]

    def in_two(df):
        return df.where(F.col("snapshot_at").isin(snapshot_literal(new), snapshot_literal(old)))

    def named(pages, item_schema, kind, with_parent):
        keys = ("snapshot_at", "workspace_id", "seq") if with_parent else ("snapshot_at", "seq")
        cols = in_two(pages.select(*keys, "status_code", "body"))
        p = usable_payloads(cols, item_schema, keys, dedup=False, error_key_allowed=True)
        it = p.select(*keys, F.posexplode("value").alias("pos", "item")).select(
            *keys, "pos", F.col("item.id").alias("id"), F.col("item.name").alias("name")
        )
        parent = F.col("workspace_id") if with_parent else F.lit(None).cast("string")
        return it.where(F.col("id").isNotNull()).select(
            F.lit(kind).alias("kind"), "snapshot_at", "seq", "pos", "id", "name", parent.alias("parent")
        )

    ds_pages = read_table(spark, root, "dataset_pages")
    rp_pages = read_table(spark, root, "report_pages")
    items = (
        named(ws_pages, schemas.WORKSPACE_ITEM, "workspace", False)
        .unionByName(named(ds_pages, schemas.DATASET_ITEM, "dataset", True))
        .unionByName(named(rp_pages, schemas.REPORT_ITEM, "report", True))
    )
    is_new = F.col("snapshot_at") == snapshot_literal(new)
    rec = F.struct("seq", "pos", "name", "parent")
    per = items.groupBy("kind", "id").agg(
        F.max(F.when(is_new, rec)).alias("n"), F.max(F.when(~is_new, rec)).alias("o")
    )

    def fetched(pages, kind):
        cols = pages.select("snapshot_at", "workspace_id", "seq", "status_code", "body").where(is_new)
        p = usable_payloads(cols, schemas.WORKSPACE_ITEM, ("workspace_id", "seq"), dedup=False)
        return p.select(F.lit(kind).alias("kind"), F.col("workspace_id").alias("parent"), F.lit(True).alias("refetched")).distinct()

    refetched = fetched(ds_pages, "dataset").unionByName(fetched(rp_pages, "report"))
    per = per.withColumn("parent", F.col("o.parent")).join(own_shuffle(refetched), ["kind", "parent"], "left")
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull() & ((F.col("kind") == "workspace") | F.col("refetched").isNotNull()), F.lit("removed"))
        .when(F.col("n").isNotNull() & F.col("o").isNotNull() & ~F.col("o.name").eqNullSafe(F.col("n.name")), F.lit("renamed"))
    )
    out = per.select("kind", "id", change.alias("change"), F.col("o.name").alias("old_name"), F.col("n.name").alias("new_name"))
    return out.where(F.col("change").isNotNull())


def null_report(s: Snapshot) -> DataFrame:
    """Rows and NULL-or-empty counts per column of the three inventory lists."""

    lists = [
        ("workspace_list", workspace_list(s.workspace_pages, s.at), schemas.WORKSPACE_LIST_COLUMNS),
        ("dataset_list", s.dataset_list(), schemas.DATASET_LIST_COLUMNS),
        ("report_list", s.report_list(), schemas.REPORT_LIST_COLUMNS),
    ]
    parts = []
    for name, df, cols in lists:
        aggs = [F.count("*").alias("_rows")] + [
            F.count(F.when(F.col(c).isNull() | (F.col(c) == ""), 1)).alias(c) for c in cols
        ]
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        counted = df.agg(*aggs).selectExpr(
            f"'{name}' AS table_name", "_rows AS row_count", f"stack({len(cols)}, {stack}) AS (column_name, null_or_empty)"
        )
        parts.append(counted.select("table_name", "column_name", "row_count", "null_or_empty"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def workspace_ties(s: Snapshot, nodes: DataFrame) -> DataFrame:
    """Workspace pairs ``a, b`` that connect the same workspaces as all pairs of report and dataset home.

    The workspaces among ``nodes`` that list or use a dataset are all connected as soon as one of
    them lists it and one uses it, so each is tied to the dataset's smallest home only.
    """
    homes = s.dataset_items(dedup=False).select(F.col("id").alias("datasetId"), F.col("workspace_id").alias("node"), F.lit(True).alias("home"))
    users = s.report_items(dedup=False).select("datasetId", F.col("workspace_id").alias("node"), F.lit(False).alias("home"))
    touches = homes.unionByName(users).where(F.col("datasetId").isNotNull()).distinct().join(nodes, "node", "left_semi")
    centres = touches.groupBy("datasetId").agg(F.min(F.when(F.col("home"), F.col("node"))).alias("b"), F.bool_and("home").alias("unused"))
    centres = centres.where(F.col("b").isNotNull() & ~F.col("unused")).select("datasetId", "b")
    return touches.join(own_shuffle(centres), "datasetId").where("node <> b").select(F.col("node").alias("a"), "b").distinct()


def linked_groups(s: Snapshot) -> DataFrame:
    nodes = own_shuffle(s.workspaces().select(F.col("workspaceId").alias("node")))
    comp = connected_components(nodes, workspace_ties(s, nodes))
    size = comp.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return comp.join(size, "group_id").select(F.col("node").alias("workspaceId"), "group_id", "group_size")


# Entry points

def workspace_asset_counts_job(spark, root):
    return asset_counts(Snapshot(spark, root))


def orphan_reports_job(spark, root):
    return orphan_reports(Snapshot(spark, root))


def unused_datasets_job(spark, root):
    return unused_datasets(Snapshot(spark, root))


def empty_workspaces_job(spark, root):
    return empty_workspaces(Snapshot(spark, root))


def duplicate_workspace_names_job(spark, root):
    return duplicate_names(Snapshot(spark, root))


def cross_workspace_reports_job(spark, root):
    return cross_workspace(Snapshot(spark, root))


def dataset_url_mismatch_job(spark, root):
    return url_mismatch(Snapshot(spark, root))


def report_lineage_job(spark, root):
    return report_lineage(Snapshot(spark, root))


def asset_catalog_job(spark, root):
    return asset_catalog(
        Snapshot(spark, root), read_table(spark, root, "schedule_bodies"), read_table(spark, root, "refresh_history")
    )


def inventory_changes_job(spark, root):
    return inventory_changes(spark, root)


def inventory_null_report_job(spark, root):
    return null_report(Snapshot(spark, root))


def linked_workspace_groups_job(spark, root):
    return linked_groups(Snapshot(spark, root))


# Reference SQL (DuckDB) stating what the snapshot questions return.

_DS_ALL = _q.snapshot_items("dataset_pages", _q.DATASET_FIELDS, "workspace_id, seq", dedup=False)
_RP_ALL = _q.snapshot_items("report_pages", _q.REPORT_FIELDS, "workspace_id, seq", dedup=False)
_WS = f"({DISTINCT_WORKSPACES_SQL})"
_DL = f"({DATASET_LIST_SQL})"
_RL = f"({REPORT_LIST_SQL})"

WORKSPACE_ASSET_COUNTS_SQL = f"""SELECT w."workspaceId", w."workspaceName", coalesce(d.n, 0) AS dataset_count, coalesce(r.n, 0) AS report_count
  FROM {_WS} w
  LEFT JOIN (SELECT "workspaceId", count(DISTINCT "datasetId") AS n FROM {_DL} l GROUP BY 1) d ON d."workspaceId" = w."workspaceId"
  LEFT JOIN (SELECT "workspaceId", count(DISTINCT "reportId") AS n FROM {_RL} l GROUP BY 1) r ON r."workspaceId" = w."workspaceId\""""

ORPHAN_REPORTS_SQL = f"""SELECT "reportId", "reportName", "datasetId", "workspaceId" FROM {_RL} r
  WHERE "datasetId" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({_DS_ALL}) d WHERE d.id = r."datasetId")"""

UNUSED_DATASETS_SQL = f"""SELECT "datasetId", d.v."datasetName", d.v."workspaceId", d.v."createdDate" FROM (
  SELECT "datasetId", first(struct_pack("datasetName" := "datasetName", "workspaceId" := "workspaceId", "createdDate" := "createdDate")
         ORDER BY "datasetName" NULLS FIRST, "workspaceId" NULLS FIRST, "createdDate" NULLS FIRST) AS v
  FROM {_DL} l WHERE "datasetId" IS NOT NULL GROUP BY 1) d
  WHERE NOT EXISTS (SELECT 1 FROM ({_RP_ALL}) r WHERE r."datasetId" = d."datasetId")"""

_NO_ITEMS = """SELECT workspace_id FROM ({src}) u GROUP BY 1 HAVING sum(coalesce(json_array_length(j->'value'), 0)) = 0"""

EMPTY_WORKSPACES_SQL = f"""SELECT w."workspaceId", w."workspaceName" FROM {_WS} w
  WHERE w."workspaceId" IN ({_NO_ITEMS.format(src=_q.usable('dataset_pages', _q.latest('dataset_pages'), dedup=False))})
    AND w."workspaceId" IN ({_NO_ITEMS.format(src=_q.usable('report_pages', _q.latest('report_pages'), dedup=False))})"""

DUPLICATE_WORKSPACE_NAMES_SQL = f"""SELECT k AS name, count(DISTINCT id) AS workspace_count, list_sort(list(DISTINCT id)) AS workspace_ids FROM (
  SELECT "workspaceId" AS id, lower(regexp_replace("workspaceName", '^\\s+|\\s+$', '', 'g')) AS k FROM {_WS} w) x
  WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(DISTINCT id) >= 2"""

CROSS_WORKSPACE_REPORTS_SQL = f"""SELECT DISTINCT r.id AS "reportId", r.workspace_id AS "reportWorkspaceId", r."datasetId",
  d.workspace_id AS "datasetWorkspaceId"
  FROM ({_RP_ALL}) r JOIN ({_DS_ALL}) d ON d.id = r."datasetId" WHERE r.workspace_id <> d.workspace_id"""

DATASET_URL_MISMATCH_SQL = f"""SELECT DISTINCT id AS "datasetId", workspace_id AS "listedWorkspaceId", u AS "urlWorkspaceId" FROM (
  SELECT id, workspace_id, {_q.url_piece('"webUrl"')} AS u FROM ({_DS_ALL}) d) x WHERE u IS NOT NULL AND u <> workspace_id"""

_DATASET_NAMES = f"""SELECT id, arg_max_null(name, seq * 1000000 + pos) AS name FROM ({_DS_ALL}) d WHERE id IS NOT NULL GROUP BY id"""

REPORT_LINEAGE_SQL = f"""SELECT r."reportId", r."reportName", r."webUrl", r."datasetId", r."workspaceId", n.name AS "datasetName", w."workspaceName"
  FROM {_RL} r LEFT JOIN ({_DATASET_NAMES}) n ON n.id = r."datasetId" LEFT JOIN {_WS} w ON w."workspaceId" = r."workspaceId\""""

ASSET_CATALOG_SQL = f"""SELECT d."datasetId", d.v."datasetName", d.v."workspaceId", w."workspaceName", coalesce(rc.n, 0) AS report_count,
  s.days, s.times, lr.status AS last_status, lr."startTime" AS last_start FROM (
  SELECT "datasetId", first(struct_pack("workspaceId" := "workspaceId", "datasetName" := "datasetName")
         ORDER BY "workspaceId" NULLS FIRST, "datasetName" NULLS FIRST) AS v FROM {_DL} l WHERE "datasetId" IS NOT NULL GROUP BY 1) d
  LEFT JOIN {_WS} w ON w."workspaceId" = d.v."workspaceId"
  LEFT JOIN (SELECT "datasetId", count(DISTINCT "reportId") AS n FROM {_RL} l GROUP BY 1) rc ON rc."datasetId" = d."datasetId"
  LEFT JOIN ({REFRESH_SCHEDULE_SQL}) s ON s."datasetId" = d."datasetId"
  LEFT JOIN ({LATEST_REFRESH_SQL}) lr ON lr.dataset_id = d."datasetId\""""


def _changes_items(table: str, fields: dict, kind: str, parent: str) -> str:
    src = _q.usable(table, "snapshot_at IN (SELECT snap FROM snaps)", dedup=False, error_key_allowed=True)
    keys = "snapshot_at, seq" + (", workspace_id" if parent != "NULL" else "")
    return (
        f"SELECT '{kind}' AS kind, snapshot_at, seq, pos, id, name, {parent}::VARCHAR AS parent "
        f"FROM ({_q.items(src, keys, fields)}) i WHERE id IS NOT NULL"
    )


def _changes_fetched(table: str, kind: str) -> str:
    src = _q.usable(table, "snapshot_at = (SELECT max(snap) FROM snaps)", dedup=False, error_key_allowed=True)
    return f"SELECT DISTINCT '{kind}' AS kind, workspace_id AS parent FROM ({src}) u"


INVENTORY_CHANGES_SQL = f"""WITH snaps AS (SELECT DISTINCT snapshot_at AS snap FROM workspace_pages ORDER BY snap DESC LIMIT 2),
  it AS ({_changes_items('workspace_pages', _q.WORKSPACE_FIELDS, 'workspace', 'NULL')}
         UNION ALL {_changes_items('dataset_pages', _q.DATASET_FIELDS, 'dataset', 'workspace_id')}
         UNION ALL {_changes_items('report_pages', _q.REPORT_FIELDS, 'report', 'workspace_id')}),
  per AS (SELECT kind, id,
      count(*) FILTER (WHERE snapshot_at = (SELECT max(snap) FROM snaps)) > 0 AS has_n,
      count(*) FILTER (WHERE snapshot_at = (SELECT min(snap) FROM snaps)) > 0 AS has_o,
      arg_max_null(name, seq * 1000000 + pos) FILTER (WHERE snapshot_at = (SELECT max(snap) FROM snaps)) AS n_name,
      arg_max_null(name, seq * 1000000 + pos) FILTER (WHERE snapshot_at = (SELECT min(snap) FROM snaps)) AS o_name,
      arg_max_null(parent, seq * 1000000 + pos) FILTER (WHERE snapshot_at = (SELECT min(snap) FROM snaps)) AS o_parent
    FROM it GROUP BY kind, id),
  refetched AS ({_changes_fetched('dataset_pages', 'dataset')} UNION ALL {_changes_fetched('report_pages', 'report')})
  SELECT kind, id, change, CASE WHEN has_o THEN o_name END AS old_name, CASE WHEN has_n THEN n_name END AS new_name FROM (
    SELECT p.*, CASE WHEN NOT has_o THEN 'added'
      WHEN NOT has_n AND (kind = 'workspace' OR EXISTS (SELECT 1 FROM refetched f WHERE f.kind = p.kind AND f.parent = p.o_parent)) THEN 'removed'
      WHEN has_n AND has_o AND o_name IS DISTINCT FROM n_name THEN 'renamed' END AS change
    FROM per p) x WHERE change IS NOT NULL"""


def _null_counts(name: str, sql: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
          count(*) FILTER (WHERE "{c}" IS NULL OR "{c}" = '') AS null_or_empty FROM ({sql}) l"""
        for c in columns
    )


INVENTORY_NULL_REPORT_SQL = " UNION ALL ".join([
    _null_counts("workspace_list", WORKSPACE_LIST_SQL, schemas.WORKSPACE_LIST_COLUMNS),
    _null_counts("dataset_list", DATASET_LIST_SQL, schemas.DATASET_LIST_COLUMNS),
    _null_counts("report_list", REPORT_LIST_SQL, schemas.REPORT_LIST_COLUMNS),
])
