"""Shards of nearly equal size, by sampled splitters.

Records are put in the order of their text's hash, so equal texts lie side by side.  A
sample, in which a record's chance is in proportion to its size, gives the splitters: the
quantiles that cut this order into ranges of about equal size, many for each shard.  A text
repeated so often that it fills several ranges shows as a splitter that repeats; its records
are dealt over those ranges.  So no range holds much more than its share, and each is sorted and summed
in a task of its own.  The sums of the ranges before it then give every record's exact
place in the whole order, and from that its shard and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.config import fresh_dir

#: Ranges for each shard; sampled records for each range.
_RANGES, _SAMPLES = 40, 32


def _splitters_below(splitters: Column, key: Column, n: int, equal: bool) -> Column:
    """How many of ``n`` sorted splitters are less than the key (or ``equal`` to it), by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in range(n.bit_length() - 1, -1, -1)])

    def step(at: Column, width: Column) -> Column:
        splitter = F.get(splitters, at + width - 1)
        return F.when(splitter <= key if equal else splitter < key, at + width).otherwise(at)

    return F.reduce(steps, F.lit(0), step)


def assign_shards(
    documents: DataFrame, shards: int = 40, range_bytes: int = 4 << 30, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus 16, so that null and empty texts count too.
    Shards are numbered from 0 and differ in size by about the size of one range (a fortieth of a shard), or
    of the largest document if that is more.  ``slot`` counts a shard's records from 0
    without gaps.  Equal texts share a shard, unless they fill more than a range.  Ranges hold
    ``range_bytes`` at most, as far as one document does.  Repeated ids are separate
    records; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    text = F.col(text_column)
    draw = F.xxhash64(F.col(id_column), F.lit("shard"))
    records = documents.select(
        F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(16).cast("long")).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"), draw.alias("draw"),
    )
    records.write.parquet(path := fresh_dir(spark, "shard_keys"))
    records = spark.read.schema(records.schema).parquet(path)

    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = max(shards * _RANGES, -(-total // range_bytes))
    chance = F.col("size") * (ranges * _SAMPLES / total)
    sample = records.where((F.xxhash64("draw", "key") / float(1 << 64) + 0.5) < chance)
    place = F.row_number().over(Window.orderBy("key")) - 1  # the sample has about ranges * _SAMPLES records
    cut = F.floor(place * ranges / F.count("*").over(Window.partitionBy()))
    quantiles = sample.select("key", cut.alias("cut")).groupBy("cut").agg(F.min("key").alias("key")).where("cut > 0")
    splitters = sorted(r.key for r in quantiles.collect())  # one less than there are ranges

    listed = F.split(F.lit(",".join(map(str, splitters))), ",").try_cast("array<long>")
    count = lambda equal: _splitters_below(listed, F.col("key"), ranges, equal)
    share = F.col("draw") / float(1 << 64) + 0.5
    ranged = records.withColumn("first", count(False)).withColumn("last", count(True))
    spread = F.col("first") + 1 + F.floor(share * (F.col("last") - F.col("first"))).cast("int")
    ranged = ranged.withColumn("range", F.when(F.col("last") - F.col("first") > 1, F.least(spread, "last")).otherwise(F.col("last")))
    ranged = ranged.drop("first", "last")
    ranged.write.parquet(path := fresh_dir(spark, "ranges"))
    ranged = spark.read.schema(ranged.schema).parquet(path)

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    sums = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    zero = F.lit(0).cast("long")
    sums = sums.select("range", F.coalesce(F.sum("bytes").over(before), zero).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), zero).alias("rows_before"))
    within = Window.partitionBy("range").orderBy("key", "draw", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.select("*", (F.sum("size").over(within) - F.col("size")).alias("start"), (F.row_number().over(within) - 1).alias("place"))
    same_text = Window.partitionBy("range", "key").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("start", F.first("start").over(same_text))
    placed = placed.join(F.broadcast(sums), "range")
    shard = F.floor((F.col("start") + F.col("bytes_before")) * F.lit(shards) / total).cast("int")
    placed = placed.select("id", "size", "text_crc32", shard.alias("shard"), (F.col("place") + F.col("rows_before")).alias("place"))
    placed.write.parquet(path := fresh_dir(spark, "places"))
    placed = spark.read.schema(placed.schema).parquet(path)
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
