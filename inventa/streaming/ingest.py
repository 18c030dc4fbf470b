"""Ingesting landed dataset responses as they arrive.

One stream reads the landed files and appends to two tables: items of usable
responses, and the unusable responses with their reason.  A response landed twice
(same ``seq``), in one micro-batch or in different ones, counts once, however late it
lands: each micro-batch is compared with the stored responses of its snapshots.  That also
makes a micro-batch that is repeated after a failure harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.config import fresh_dir
from inventa.operators.envelope import classify
from inventa.sources.landed import all_snapshots, snapshot_literal, stream_path
from inventa.streaming.sources import landed_stream, run_available

KEYS = ("snapshot_at", "workspace_id", "seq")
ITEM_COLUMNS = ["snapshot_at", "workspace_id", "seq", "pos", "id", "name", "createdDate", "webUrl", "isRefreshable"]
ITEM_SCHEMA = (
    "snapshot_at timestamp, workspace_id string, seq bigint, pos int, id string, name string, "
    "createdDate string, webUrl string, isRefreshable boolean"
)
REJECT_SCHEMA = "snapshot_at timestamp, workspace_id string, seq bigint, status_code int, reason string"


def _store(batch: DataFrame, items_path: str, rejects_path: str) -> None:
    """Append a micro-batch's responses that are not stored yet; only parsed rows are shuffled."""
    spark = batch.sparkSession
    found = classify(batch.select(*KEYS, "status_code", "body"), schemas.DATASET_ITEM).persist()
    same_snapshot = F.col("snapshot_at").isNull() | F.col("snapshot_at").isin([snapshot_literal(s) for s in all_snapshots(batch)])
    stored = lambda path, schema: spark.read.schema(schema).parquet(path).where(same_snapshot).select("seq")
    usable = found.where(F.col("reason").isNull()).select(*KEYS, F.col("_parsed.value").alias("value")).dropDuplicates(["seq"])
    new = usable.join(stored(items_path, ITEM_SCHEMA), "seq", "left_anti").select(*KEYS, F.posexplode("value").alias("pos", "item"))
    fields = [F.col(f"item.{f}").alias(f) for f in schemas.DATASET_ITEM.fieldNames()]
    new.select(*KEYS, "pos", *fields).write.mode("append").parquet(items_path)
    bad = found.where(F.col("reason").isNotNull()).select(*KEYS, "status_code", "reason").dropDuplicates(["seq"])
    bad.join(stored(rejects_path, REJECT_SCHEMA), "seq", "left_anti").select(*KEYS, "status_code", "reason").write.mode("append").parquet(rejects_path)
    found.unpersist()


def run_ingest(
    spark: SparkSession,
    source: str,
    items_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the available responses' items and rejects; returns both tables as read back."""
    spark.createDataFrame([], ITEM_SCHEMA).write.mode("ignore").parquet(items_path)
    spark.createDataFrame([], REJECT_SCHEMA).write.mode("ignore").parquet(rejects_path)
    pages = landed_stream(spark, source, schemas.DATASET_PAGES, file_glob, max_files_per_trigger)
    writer = pages.writeStream.foreachBatch(lambda batch, _: _store(batch, items_path, rejects_path))
    run_available(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(ITEM_SCHEMA).parquet(items_path), spark.read.schema(REJECT_SCHEMA).parquet(rejects_path)


def response_stream_ingest_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ingest the dataset responses; with the ``output`` of an earlier run, only those landed since."""
    out = output or fresh_dir(spark, "response_ingest")
    items, _ = run_ingest(
        spark, stream_path(root, "dataset_pages"), f"{out}/items", f"{out}/rejects", f"{out}/checkpoint"
    )
    return items.select(*ITEM_COLUMNS)
