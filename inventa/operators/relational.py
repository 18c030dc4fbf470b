"""Small relational building blocks: projections, filters, unions, last-wins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventa.config import shared_dir


def union_records(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; absent columns are NULL and duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def last_value_by_key(df: DataFrame, key: str, values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with the values of its last row by ``order``.

    Expressed as ``max(struct(order..., values...))`` so the aggregation combines
    map-side and a hot key never gathers its rows in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])).alias("_last")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(packed)
        .select(key, *[F.col(f"_last.{v}").alias(v) for v in values])
    )


def text_key(c: str | Column) -> Column:
    """Trimmed, Unicode lower-cased text used to compare names and principals."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def own_shuffle(once: DataFrame) -> DataFrame:
    """Rows just made unique on a key, stored before a join on that key.

    Spark splits a hot key only if both sides are shuffled for the join itself.
    """
    shared_dir(once.sparkSession)
    return once.checkpoint()


def running_total(df: DataFrame, order: Sequence[str], value: str, partitions: int, name: str = "running") -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows up to this one in ``order`` (ties by an id).

    A distributed prefix sum that no hot key can pile into one task: rows are
    range-partitioned by ``order`` plus a unique id (so even one instant
    holding a third of all rows is split), summed within each partition, and
    shifted by the totals of the partitions before it.  The offsets table has
    one row per partition, so broadcasting it is bounded by ``partitions``.
    The range-partitioned rows are checkpointed, so both passes read the same
    rows in the same partitions.
    """
    keyed = df.withColumn("_uid", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(int(partitions), *order, "_uid").withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*order, "_uid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy("_pid").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid", "left")
    return out.withColumn(name, F.col("_local") + F.coalesce("_offset", F.lit(0))).drop("_uid", "_pid", "_local", "_offset")


def max_consecutive_gap(df: DataFrame, key: str, value: str, partitions: int) -> DataFrame:
    """Per ``key``: ``n`` (rows) and ``max_gap``, the largest difference between consecutive ``value``s.

    ``max_gap`` is NULL for keys with one row; equal values give a gap of 0.
    Rows are range-partitioned by (key, value, unique id), so a key holding a
    third of all rows is spread over many tasks.  Gaps inside a partition come
    from a window over that partition only; gaps across a partition boundary
    are stitched from each partition's first and last row, a table with one
    row per partition.  The partitioned rows are checkpointed so every pass
    reads the same rows in the same partitions.
    """
    keyed = df.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull())
    keyed = keyed.withColumn("_uid", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(int(partitions), key, value, "_uid").withColumn("_pid", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy("_pid").orderBy(key, value, "_uid")
    inside = (
        ranged.select(key, value, F.lag(key).over(order).alias("_pk"), F.lag(value).over(order).alias("_pv"))
        .where(F.col("_pk") == F.col(key))
        .select(key, (F.col(value) - F.col("_pv")).alias("_gap"))
    )
    ends = ranged.groupBy("_pid").agg(
        F.min(F.struct(key, value)).alias("_first"), F.max(F.struct(key, value)).alias("_last")
    )
    across = (
        ends.select(F.lag("_last").over(Window.orderBy("_pid")).alias("_prev"), "_first")
        .where(F.col("_prev")[key] == F.col("_first")[key])
        .select(F.col("_first")[key].alias(key), (F.col("_first")[value] - F.col("_prev")[value]).alias("_gap"))
    )
    gaps = inside.unionByName(across).groupBy(key).agg(F.max("_gap").alias("max_gap"))
    counts = ranged.groupBy(key).agg(F.count("*").alias("n"))
    return counts.join(gaps, key, "left")


def with_prior(df: DataFrame, key: str, order: str, value: str, partitions: int) -> DataFrame:
    """Adds, per row, what came before it within its ``key`` in ``order`` (ties by a unique id).

    New columns: ``prior_n`` (earlier rows), ``prior_sum`` (sum of their
    ``value``), ``prev_order`` and ``prev_value`` (the row just before; NULL
    for a key's first row).  Rows are range-partitioned by (key, order,
    unique id), so a key holding a third of all rows is spread over many
    tasks.  Each partition works out its own part; a key continuing from
    earlier partitions is shifted by the totals and last row of those
    partitions, taken from a table with one row per (partition, key).
    """
    keyed = df.withColumn("_uid", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(int(partitions), key, order, "_uid").withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid", key).orderBy(order, "_uid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        (F.row_number().over(w) - 1).alias("_ln"),
        F.coalesce(F.sum(value).over(before), F.lit(0)).alias("_ls"),
        F.lag(order).over(w).alias("_lo"),
        F.lag(value).over(w).alias("_lv"),
    )
    totals = ranged.groupBy("_pid", key).agg(
        F.count("*").alias("_n"), F.coalesce(F.sum(value), F.lit(0)).alias("_s"),
        F.max(F.struct(order, "_uid", value)).alias("_last"),
    )
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", key,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_os"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_pid")).alias("_prev"),
    )
    j = local.join(offsets, ["_pid", key], "left")
    return j.select(
        *[c for c in df.columns],
        (F.col("_ln") + F.coalesce("_on", F.lit(0))).alias("prior_n"),
        (F.col("_ls") + F.coalesce("_os", F.lit(0))).alias("prior_sum"),
        F.when(F.col("_ln") > 0, F.col("_lo")).otherwise(F.col("_prev")[order]).alias("prev_order"),
        F.when(F.col("_ln") > 0, F.col("_lv")).otherwise(F.col("_prev")[value]).alias("prev_value"),
    )


def with_next(df: DataFrame, key: str, order: Sequence[str], value: str, partitions: int, name: str = "next") -> DataFrame:
    """Adds ``name``: the first non-NULL ``value`` at or after each row within its ``key`` in ``order``.

    ``key`` is a text column without NULLs.  Rows are range-partitioned by (key, order,
    unique id), so a key holding a third of all rows is spread over many tasks.  Only the
    last key of a partition can go on in the next ones; what it finds there is read from a
    table with one row per partition, whose size ``partitions`` bounds.  The partitioned
    rows are checkpointed so every pass reads the same rows in the same partitions.
    """
    shared_dir(df.sparkSession)
    keyed = df.withColumn("_uid", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(int(partitions), key, *order, "_uid").withColumn("_pid", F.spark_partition_id()).checkpoint()
    back = [F.col(c).desc() for c in (*order, "_uid")]
    upward = Window.partitionBy("_pid", key).orderBy(*back).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_here", F.last(value, ignorenulls=True).over(upward))

    earliest = F.min(F.when(F.col(value).isNotNull(), F.struct(*order, "_uid", value))).alias("_v")
    heads = ranged.groupBy("_pid", key).agg(earliest).groupBy("_pid").agg(
        F.min_by("_v", key).alias("_v"), F.min(key).alias("_first"), F.max(key).alias("_last_key")
    )
    # per partition, what its first key finds from there on; the partition before hands it to its last key
    onward = Window.partitionBy("_first").orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heads = heads.withColumn("_found", F.last(f"_v.{value}", ignorenulls=True).over(onward))
    after = F.lead(F.struct("_first", "_found")).over(Window.orderBy("_pid"))
    carried = heads.select("_pid", F.col("_last_key").alias("_k"), after.alias("_a")).where("_a._first = _k")
    carried = carried.select("_pid", "_k", F.col("_a._found").alias("_later"))
    out = local.join(F.broadcast(carried), (local["_pid"] == carried["_pid"]) & (local[key] == carried["_k"]), "left")
    return out.select(*df.columns, F.coalesce("_here", "_later").alias(name))
