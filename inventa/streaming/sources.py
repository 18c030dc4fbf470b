"""Streaming reads of landed tables and helpers to run a stream over a bounded replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema.

    ``file_glob`` keeps only matching file names, so one landed table can be
    streamed out of a folder that holds several.  ``max_files_per_trigger``
    bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(folder)


def landed_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None) -> DataFrame:
    """The files that :func:`landed_stream` reads, as a batch."""
    reader = spark.read.schema(schema)
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder)


def store_new(rows: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Append what is new in the stream ``rows`` to the Parquet table ``folder``, each row once; returns the whole table."""
    writer = rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    run_available(writer.outputMode("append").trigger(availableNow=True).start())
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def settle(result: DataFrame, output: str) -> DataFrame:
    """Write a final result to a new folder below ``output/settled`` and read it back."""
    path = f"{output}/settled/{uuid.uuid4().hex[:12]}"
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def run_available(query: StreamingQuery) -> str | None:
    """Wait for an ``availableNow`` query to finish; returns its last event-time watermark.

    Raises the query's error, if any.  The watermark is ISO-8601 text (UTC) or
    None when the query has no event-time column.
    """
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    watermark = None
    for progress in query.recentProgress:
        event_time = progress.get("eventTime") or {}
        if event_time.get("watermark"):
            watermark = event_time["watermark"]
    return watermark
