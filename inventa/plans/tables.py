"""Catalog tables: create, overwrite, bounded-file writes, scans and merges.

Tables are external Parquet tables in a database whose location is under the
session's shared folder.  Overwrites use ``insertInto(overwrite=True)`` so an
existing table keeps its location.  A file bound is applied with
``repartition`` (not ``coalesce``, so the work before the write stays
parallel); without one, adaptive rebalancing sizes the files.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa import schemas
from inventa.config import fresh_dir, shared_dir
from inventa.operators.envelope import PARSED, classify, usable_payloads
from inventa.plans import sqltext as _q
from inventa.plans.inventory import (
    DATASET_LIST_SQL,
    REPORT_LIST_SQL,
    WORKSPACE_LIST_SQL,
    dataset_list,
    datasets_to_list,
    report_list,
    reports_to_list,
    workspace_list,
)
from inventa.sources.files import storage_inventory
from inventa.sources.inline import inline_table
from inventa.sources.landed import all_snapshots, latest_snapshots, read_table, resolve_snapshot, snapshot_literal


def quoted(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def create_database(spark: SparkSession, name: str | None = None) -> str:
    """The database ``name``, created below the shared folder if absent; without a name, a new one.  Returns its name."""
    name = name or f"inventory_{uuid.uuid4().hex[:10]}"
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE {quoted(name)} LOCATION '{fresh_dir(spark, name)}'")
    return name


def table_drop(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def table_create(spark: SparkSession, name: str, schema: T.StructType, location: str, fmt: str = "parquet") -> None:
    """Create (or replace) an empty external table with a fixed schema at ``location``."""
    table_drop(spark, name)
    cols = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {quoted(name)} ({cols}) USING {fmt} LOCATION '{location}'")
    inline_table(spark, [], schema).write.insertInto(name, overwrite=True)


def table_overwrite(df: DataFrame, name: str, location: str | None = None, fmt: str = "parquet", files: int | None = None) -> None:
    """Replace all rows of a table, creating it when needed; a rerun never appends."""
    spark = df.sparkSession
    out = df.repartition(files) if files else df
    if spark.catalog.tableExists(name):
        order = spark.table(name).columns
        out.select(*order).write.insertInto(name, overwrite=True)
        return
    writer = out.write.format(fmt).mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def compact_write(df: DataFrame, name: str, files: int = 1, location: str | None = None, fmt: str = "parquet") -> None:
    """:func:`table_overwrite` with at most ``files`` data files."""
    table_overwrite(df, name, location, fmt, files=max(1, int(files)))


def clustered_write(df: DataFrame, name: str, first: str, second: str, files: int = 64) -> None:
    """:func:`table_overwrite` in at most ``files`` data files, each with a short range of both columns.

    The values of ``first`` are cut into stripes and those of ``second`` into finer steps, each with about equally
    many rows.  Rows are then stored along a line that runs up one stripe and down the next, so that a file that
    reaches into the next stripe still has neighbouring values.  A filter on either column skips most files.
    Equal values are split by their other columns, so one frequent value fills several files instead of a large one.
    """
    shared_dir(df.sparkSession)
    stripes = df.repartitionByRange(max(1, round(files**0.5)), first).withColumn("_stripe", F.spark_partition_id()).checkpoint()
    cells = stripes.repartitionByRange(files, second).withColumn("_step", F.spark_partition_id()).checkpoint()
    line = F.when(F.col("_stripe") % 2 == 0, F.col("_step")).otherwise(-F.col("_step"))
    placed = cells.withColumn("_line", line).withColumn("_rest", F.xxhash64(*[F.col(quoted(c)) for c in df.columns]))
    table_overwrite(placed.repartitionByRange(files, "_stripe", "_line", "_rest").select(*[F.col(quoted(c)) for c in df.columns]), name)


def table_scan(spark: SparkSession, name: str, columns=None) -> DataFrame:
    t = spark.table(name)
    return t.select(*columns) if columns else t


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def filter_by_workspace(table: DataFrame, workspace_id: str) -> DataFrame:
    """Rows of a stored table for one workspace; the filter reaches the scan."""
    return table.where(F.col("workspaceId") == F.lit(workspace_id))


# Inventory snapshot

INVENTORY_TABLES = ("workspace_list", "dataset_list", "report_list")
SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


def _snapshot_parts(pages: DataFrame, item_schema: T.StructType, at) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Classify one snapshot's responses once; returns (classified, rejects, items).

    The classified rows are persisted, so the rejects check and the list are
    both built from a single parse of each body.
    """
    keys = ["snapshot_at", "workspace_id", "seq"]
    if "workspace_id" not in pages.columns:
        pages = pages.withColumn("workspace_id", F.lit(None).cast("string"))
    cols = pages.where(F.col("snapshot_at") == at).select(*keys, "status_code", "body")
    c = classify(cols, item_schema).persist(StorageLevel.MEMORY_AND_DISK)
    rejects = c.where(F.col("reason").isNotNull()).select(*keys, "status_code", "reason").dropDuplicates(["seq"])
    payloads = c.where(F.col("reason").isNull()).select(*keys, F.col(f"{PARSED}.value").alias("value")).dropDuplicates(["seq"])
    items = payloads.select(*keys, F.posexplode("value").alias("pos", "item")).select(
        *keys, "pos", *[F.col(f"item.{f}").alias(f) for f in item_schema.fieldNames()]
    )
    return c, rejects, items


def stage_snapshot(
    workspace_pages: DataFrame, dataset_pages: DataFrame, report_pages: DataFrame, micros: int | None, new_path, files: int | None = None
) -> tuple[dict[str, tuple[int, int]], dict[str, str], str]:
    """Write one snapshot's rejects and, if there are none, its three lists to new folders.

    ``new_path(name)`` gives an unused folder.  Returns the rows and rejects of each list,
    the folders of the lists (none when any response was rejected) and that of the
    rejects.  Each body is parsed once.  Without a bound on ``files``, adaptive
    rebalancing sizes the files, so no single task writes a whole large list.
    """
    at = snapshot_literal(micros)
    ws_c, ws_rej, ws_items = _snapshot_parts(workspace_pages, schemas.WORKSPACE_ITEM, at)
    ds_c, ds_rej, ds_items = _snapshot_parts(dataset_pages, schemas.DATASET_ITEM, at)
    rp_c, rp_rej, rp_items = _snapshot_parts(report_pages, schemas.REPORT_ITEM, at)
    lists = {
        "workspace_list": ws_items.select(F.col("id").alias("workspaceId"), F.col("name").alias("workspaceName")),
        "dataset_list": datasets_to_list(ds_items),
        "report_list": reports_to_list(rp_items),
    }
    rejects = (
        ws_rej.withColumn("table_name", F.lit("workspace_list"))
        .unionByName(ds_rej.withColumn("table_name", F.lit("dataset_list")))
        .unionByName(rp_rej.withColumn("table_name", F.lit("report_list")))
    )
    spark = workspace_pages.sparkSession
    try:
        rejects.write.parquet(rejects_path := new_path("response_rejects"))
        found = spark.read.schema(rejects.schema).parquet(rejects_path).groupBy("table_name").count().collect()
        rejected = {r["table_name"]: r["count"] for r in found}
        staged, rows = {}, {}
        for name, lst in lists.items():
            if rejected:
                rows[name] = lst.count()
                continue
            staged[name] = new_path(name)
            sized = lst.repartition(files) if files else lst.hint("rebalance")
            sized.write.parquet(staged[name])
            rows[name] = spark.read.schema(lst.schema).parquet(staged[name]).count()
    finally:
        for c in (ws_c, ds_c, rp_c):
            c.unpersist()
    return {n: (rows[n], rejected.get(n, 0)) for n in INVENTORY_TABLES}, staged, rejects_path


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` the table of the Parquet files at ``path``, creating it if absent."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    cols = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
    spark.sql(f"CREATE TABLE {quoted(name)} ({cols}) USING parquet LOCATION '{path}'")


def inventory_snapshot(
    spark: SparkSession,
    workspace_pages: DataFrame,
    dataset_pages: DataFrame,
    report_pages: DataFrame,
    database: str,
    snapshot=None,
    files: int | None = None,
) -> DataFrame:
    """Build and overwrite the three inventory tables of one snapshot.

    Bad responses of the snapshot go to ``<database>.response_rejects`` with
    their parent keys and seq.  When there is any, none of the three tables is
    touched.  Otherwise each list is written to a new folder and only then
    are the three tables pointed at their new folders, so a failed write never
    leaves a half-replaced inventory.  Each table gets at most ``files`` data
    files.  Returns one summary row per list.
    """
    micros = resolve_snapshot(workspace_pages, snapshot)
    counts, staged, rejects = stage_snapshot(
        workspace_pages, dataset_pages, report_pages, micros, lambda name: fresh_dir(spark, name), files
    )
    for name, path in {"response_rejects": rejects, **staged}.items():
        point_table(spark, f"{database}.{name}", path)
    return inline_table(spark, [(n, *counts[n], bool(staged)) for n in INVENTORY_TABLES], SUMMARY_SCHEMA)


# Kept inventory: loads every new snapshot once

LOAD_LOG = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("stored_rows", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rejects_path", T.StringType()),
])


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The loads of a kept inventory, one row per snapshot and list; ``path`` holds the list's rows after that load."""
    log = f"{folder.rstrip('/')}/log"
    spark.createDataFrame([], LOAD_LOG).write.mode("ignore").parquet(log)
    return spark.read.schema(LOAD_LOG).parquet(log)


def kept_list(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """``workspace_list``, ``dataset_list`` or ``report_list`` as last loaded; None before the first good load."""
    last = load_log(spark, folder).where((F.col("table_name") == name) & F.col("written")).orderBy(F.col("snapshot_at").desc()).first()
    return spark.read.parquet(last["path"]) if last else None


def inventory_catch_up(spark: SparkSession, workspace_pages: DataFrame, dataset_pages: DataFrame, report_pages: DataFrame, folder: str) -> DataFrame:
    """Load every landed snapshot that ``folder`` has not loaded yet, oldest first; returns the log of all loads.

    Each snapshot is written to new folders.  One row per list, added to the log in a single
    file, then makes its three lists the kept ones together, or keeps the earlier ones if
    any response was rejected or a newer snapshot is kept already (this one landed late).  A
    run that is stopped before that leaves no trace in the log, so the next one loads the snapshot again.  Read the tables with :func:`kept_list`.
    Folders of earlier loads stay until their owner removes them.
    """
    folder = folder.rstrip("/")
    pages = (workspace_pages, dataset_pages, report_pages)
    log = load_log(spark, folder)
    done = set(all_snapshots(log))
    for micros in sorted({m for p in pages for m in all_snapshots(p)} - done):
        good = load_log(spark, folder).where("written").withColumn("at", F.unix_micros("snapshot_at"))
        before = {r["table_name"]: r for r in good.orderBy("at").collect()}
        counts, staged, rejects = stage_snapshot(*pages, micros, lambda name: f"{folder}/{name}/{micros}-{uuid.uuid4().hex[:12]}")
        written = bool(staged) and all(r["at"] < micros for r in before.values())
        rows = []
        for name, (row_count, rejected) in counts.items():
            kept = (row_count, staged[name]) if written else (before[name]["stored_rows"], before[name]["path"]) if before else (0, None)
            rows.append((name, rejected, written, *kept, rejects))
        entry = inline_table(spark, rows, T.StructType(LOAD_LOG.fields[1:])).withColumn("snapshot_at", snapshot_literal(micros))
        entry.select(LOAD_LOG.fieldNames()).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return load_log(spark, folder)


# Dataset history merge

HISTORY_SCHEMA = T.StructType([
    T.StructField("datasetId", T.StringType()),
    T.StructField("datasetName", T.StringType()),
    T.StructField("listedWorkspaceId", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])


def seen_datasets(dataset_pages: DataFrame) -> DataFrame:
    """One row per dataset id listed in any snapshot given: when first and last, with its last listing's name and workspace."""
    pages = dataset_pages.where(F.col("snapshot_at").isNotNull()).select("snapshot_at", "workspace_id", "seq", "status_code", "body")
    items = usable_payloads(pages, schemas.WORKSPACE_ITEM, ("snapshot_at", "workspace_id", "seq"), dedup=False, error_key_allowed=True)
    items = items.select("snapshot_at", "workspace_id", "seq", F.posexplode("value").alias("pos", "item")).where("item.id is not null")
    return items.groupBy(F.col("item.id").alias("datasetId")).agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max(F.struct("snapshot_at", "seq", "pos", F.col("item.name").alias("name"), "workspace_id")).alias("l"),
    )


def merge_snapshots(spark: SparkSession, table: str, dataset_pages: DataFrame) -> None:
    """Upsert the snapshots of ``dataset_pages`` into the history table keyed by datasetId, all in one pass.

    Matches update last/first seen and, when the listing is not older than
    the stored last sighting, name and workspace; new ids are inserted; ids not
    listed stay.  ``is_current`` marks rows seen in the newest merged snapshot.
    Re-merging a snapshot gives the same table.  The new state is written to a
    fresh folder and the table is pointed at it, so the table is never read
    and overwritten by the same plan.
    """
    snapshots = latest_snapshots(dataset_pages)
    if not snapshots:
        return
    cur, new = spark.table(table).alias("c"), seen_datasets(dataset_pages).alias("n")
    j = cur.join(new, F.col("c.datasetId") == F.col("n.datasetId"), "full_outer")
    seen = F.col("n.l.snapshot_at")
    newer = seen.isNotNull() & (F.col("c.last_seen").isNull() | (seen >= F.col("c.last_seen")))
    merged = j.select(
        F.coalesce("n.datasetId", "c.datasetId").alias("datasetId"),
        F.when(newer, F.col("n.l.name")).otherwise(F.col("c.datasetName")).alias("datasetName"),
        F.when(newer, F.col("n.l.workspace_id")).otherwise(F.col("c.listedWorkspaceId")).alias("listedWorkspaceId"),
        F.least("c.first_seen", "n.first_seen").alias("first_seen"),
        F.greatest("c.last_seen", seen).alias("last_seen"),
    )
    # kept with the table, because a snapshot that lists nothing leaves no trace in its rows
    kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(table)}").collect()}
    newest = max(int(kept.get("newest_snapshot", snapshots[0])), snapshots[0])
    final = merged.withColumn("is_current", F.col("last_seen") == snapshot_literal(newest))
    final.write.parquet(path := fresh_dir(spark, "dataset_history"))
    spark.sql(f"ALTER TABLE {quoted(table)} SET TBLPROPERTIES ('newest_snapshot' = '{newest}')")
    point_table(spark, table, path)


def dataset_history(spark: SparkSession, dataset_pages: DataFrame, table: str) -> DataFrame:
    """Merge every snapshot into ``table`` (created empty if absent)."""
    if not spark.catalog.tableExists(table):
        table_create(spark, table, HISTORY_SCHEMA, fresh_dir(spark, "dataset_history"))
    merge_snapshots(spark, table, dataset_pages)
    return spark.table(table)


# Entry points

# Jobs that keep tables take the name of a ``database``: called again with it, they overwrite or merge its tables.

def inventory_snapshot_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    db = create_database(spark, database)
    return inventory_snapshot(
        spark,
        read_table(spark, root, "workspace_pages"),
        read_table(spark, root, "dataset_pages"),
        read_table(spark, root, "report_pages"),
        db,
    )


def inventory_catch_up_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The log of all loads into ``folder`` (default a new one), after loading what is new."""
    pages = [read_table(spark, root, n) for n in ("workspace_pages", "dataset_pages", "report_pages")]
    log = inventory_catch_up(spark, *pages, folder or fresh_dir(spark, "kept_inventory"))
    return log.drop("path", "rejects_path")


def table_overwrite_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    pages = read_table(spark, root, "dataset_pages")
    snaps = all_snapshots(pages)[:2]
    name = f"{create_database(spark, database)}.dataset_list"
    if not spark.catalog.tableExists(name):
        table_create(spark, name, schemas.string_schema(schemas.DATASET_LIST_COLUMNS), fresh_dir(spark, "dataset_list"))
    for micros in snaps:
        table_overwrite(dataset_list(pages, micros), name)
    return spark.table(name)


def compact_write_job(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    db = create_database(spark)
    name = f"{db}.report_list"
    compact_write(report_list(read_table(spark, root, "report_pages")), name, files, fresh_dir(spark, "report_list"))
    return spark.table(name)


def clustered_write_job(spark: SparkSession, root: str, files: int = 64, database: str | None = None) -> DataFrame:
    """Stores the report list for look-ups by workspace or by dataset; returns its rows with the data file of each."""
    name = f"{create_database(spark, database)}.reports_by_place"
    clustered_write(report_list(read_table(spark, root, "report_pages")), name, "workspaceId", "datasetId", files)
    return spark.table(name).select("*", F.col("_metadata.file_name").alias("file"))


def storage_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dataset lists of the snapshots below a fresh root and lists its data files."""
    pages = read_table(spark, root, "dataset_pages")
    store = fresh_dir(spark, "store")
    for micros in all_snapshots(pages):
        dataset_list(pages, micros).repartition(2).write.parquet(f"{store}/dataset_list/snapshot={micros}")
    return storage_inventory(spark, store)


def workspace_reports_job(spark: SparkSession, root: str, workspace_id: str | None = None) -> DataFrame:
    db = create_database(spark)
    name = f"{db}.report_list"
    table_overwrite(report_list(read_table(spark, root, "report_pages")), name, fresh_dir(spark, "report_list"))
    stored = spark.table(name)
    if workspace_id is None:
        top = (
            stored.where(F.col("workspaceId").isNotNull())
            .groupBy("workspaceId").count()
            .orderBy(F.col("count").desc(), F.col("workspaceId").asc())
            .limit(1).collect()
        )
        workspace_id = top[0]["workspaceId"] if top else None
    if workspace_id is None:
        return stored.where(F.lit(False))
    return filter_by_workspace(stored, workspace_id)


def workspace_links_job(spark: SparkSession, root: str, prefix: str = "https://app.bi.example/groups/") -> DataFrame:
    return workspace_list(read_table(spark, root, "workspace_pages")).withColumn("webUrl", F.lit(prefix))


def dataset_history_merge_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    db = create_database(spark, database)
    return dataset_history(spark, read_table(spark, root, "dataset_pages"), f"{db}.dataset_history")


# Reference SQL (DuckDB).

TABLE_OVERWRITE_SQL = DATASET_LIST_SQL
COMPACT_WRITE_SQL = REPORT_LIST_SQL

WORKSPACE_REPORTS_SQL = f"""SELECT * FROM ({REPORT_LIST_SQL}) r WHERE "workspaceId" = (
  SELECT "workspaceId" FROM ({REPORT_LIST_SQL}) c WHERE "workspaceId" IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, "workspaceId" LIMIT 1)"""

WORKSPACE_LINKS_SQL = f"""SELECT *, 'https://app.bi.example/groups/' AS "webUrl" FROM ({WORKSPACE_LIST_SQL}) w"""

_ALL_DATASET_ITEMS = _q.items(
    _q.usable("dataset_pages", dedup=False, error_key_allowed=True), "snapshot_at, workspace_id, seq", _q.DATASET_FIELDS
)

DATASET_HISTORY_MERGE_SQL = f"""SELECT id AS "datasetId",
  arg_max_null(name, struct_pack(s := snapshot_at, q := seq, p := pos)) AS "datasetName",
  arg_max_null(workspace_id, struct_pack(s := snapshot_at, q := seq, p := pos)) AS "listedWorkspaceId",
  min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
  max(snapshot_at) = (SELECT max(snapshot_at) FROM dataset_pages) AS is_current
  FROM ({_ALL_DATASET_ITEMS}) i WHERE id IS NOT NULL GROUP BY id"""
