"""Reading landed tables and picking inventory snapshots.

Each landed table is a Parquet dataset ``<root>/<name>.parquet``.  Snapshot
filters are turned into literals before the plan is built, so they reach the
Parquet scan as pushed filters (and prune partitions when the table is
partitioned by ``snapshot_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path that a stream accepts whether the landed table is one file or a folder of part files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table by name; columns are pruned by the queries that use it."""
    return spark.read.parquet(table_path(root, name))


def snapshot_literal(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds (NULL matches nothing)."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def latest_snapshots(pages: DataFrame, n: int = 1) -> list[int]:
    """The ``n`` greatest distinct ``snapshot_at`` values, newest first, as epoch micros.

    This is a small aggregate over one column; its result is bounded by ``n``.
    """
    rows = (
        pages.select(F.unix_micros("snapshot_at").alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .orderBy(F.col("s").desc())
        .limit(n)
        .collect()
    )
    return [r["s"] for r in rows]


def all_snapshots(pages: DataFrame) -> list[int]:
    """Every distinct ``snapshot_at``, oldest first, as epoch micros; one small value per inventory run."""
    rows = pages.select(F.unix_micros("snapshot_at").alias("s")).where(F.col("s").isNotNull()).distinct().collect()
    return sorted(r["s"] for r in rows)


def resolve_snapshot(pages: DataFrame, snapshot=None) -> int | None:
    """Epoch micros of the requested snapshot, or of the latest one when not given."""
    if snapshot is None:
        found = latest_snapshots(pages, 1)
        return found[0] if found else None
    if isinstance(snapshot, int):
        return snapshot
    row = pages.sparkSession.range(1).select(F.unix_micros(F.lit(snapshot).cast("timestamp")).alias("s")).first()
    return row["s"]


def at_snapshot(pages: DataFrame, snapshot=None) -> DataFrame:
    """Rows of one snapshot (default the latest)."""
    micros = resolve_snapshot(pages, snapshot)
    return pages.where(F.col("snapshot_at") == snapshot_literal(micros))
