"""Distinct datasets refreshed in any range of days, from one small summary per day.

New answers arrive as a stream.  Each micro-batch stores a HyperLogLog sketch per day in a folder of its
own, named by its number, so a batch that is repeated after a failure replaces itself.  Sketches can be
merged, and merging one twice changes nothing.  So any range is the union of two
ranges whose length is a power of two, which are built once from the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa import schemas
from inventa.config import fresh_dir
from inventa.functions.text import parse_instant, utc_date
from inventa.plans.refresh import history_items
from inventa.sources.landed import stream_path
from inventa.streaming.sources import landed_stream, run_available

#: Base-2 logarithm of a sketch's registers; the standard error is 1.04 / sqrt(2 ** 12), 1.6%.
REGISTERS = 12
SUMMARIES = "refresh_day date, datasets binary"


def day_summaries(refresh_history: DataFrame) -> DataFrame:
    """``refresh_day, datasets``: a sketch of the datasets with a refresh that started on that UTC day."""
    items = history_items(refresh_history, attempts=False).select("dataset_id", utc_date(parse_instant("startTime")).alias("refresh_day"))
    return items.where("refresh_day is not null").groupBy("refresh_day").agg(F.hll_sketch_agg("dataset_id", REGISTERS).alias("datasets"))


def summarize_new(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the answers that landed in ``source`` since the last call to the summaries in ``folder``; returns them all."""
    stored = f"{folder}/summaries"
    spark.createDataFrame([], SUMMARIES).write.mode("ignore").parquet(f"{stored}/batch=-1")
    history = landed_stream(spark, source, schemas.REFRESH_HISTORY, None, max_files_per_trigger)
    writer = history.writeStream.foreachBatch(lambda batch, n: day_summaries(batch).write.mode("overwrite").parquet(f"{stored}/batch={n}"))
    run_available(writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema(SUMMARIES).parquet(stored)


def datasets_in_any_period(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day, datasets_estimate`` for every pair of days with refreshes, from the summaries alone."""
    days = summaries.groupBy("refresh_day").agg(F.hll_union_agg("datasets").alias("u0"))
    order = Window.orderBy("refresh_day")  # one small row for each day
    days = days.withColumn("at", F.row_number().over(order) - 1)
    count, levels = days.count(), 1
    while 1 << levels <= count:  # the days from this one on, twice as many as on the level before
        days = days.withColumn(f"u{levels}", F.hll_union(f"u{levels - 1}", F.lead(f"u{levels - 1}", 1 << (levels - 1)).over(order)))
        levels += 1
    ranges = days.select("refresh_day", "at", F.array(*[f"u{i}" for i in range(levels)]).alias("unions"))
    pairs = ranges.withColumn("end", F.explode(F.sequence("at", F.lit(max(count, 1) - 1))))
    level = F.floor(F.log2(F.col("end") - F.col("at") + 1.5)).cast("int")
    pairs = pairs.withColumn("level", level).select(
        F.col("refresh_day").alias("first_day"), "end", "level", F.get("unions", F.col("level")).alias("head"),
        (F.col("end") + 1 - F.pow(F.lit(2), F.col("level")).cast("int")).alias("tail_at"),
    )
    tails = ranges.select(F.col("at").alias("tail_at"), "unions")
    last = ranges.select(F.col("at").alias("end"), F.col("refresh_day").alias("last_day"))
    return pairs.join(tails, "tail_at").join(last, "end").select(
        "first_day", "last_day", F.hll_sketch_estimate(F.hll_union("head", F.get("unions", F.col("level")))).alias("datasets_estimate")
    )


def datasets_in_any_period_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All periods; with the ``folder`` of an earlier run, only answers landed since are read."""
    return datasets_in_any_period(summarize_new(spark, stream_path(root, "refresh_history"), folder or fresh_dir(spark, "day_summaries")))
