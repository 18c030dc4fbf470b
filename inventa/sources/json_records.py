"""Reading JSON texts without an envelope as records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.functions.responses import is_json_object, status_ok
from inventa.operators.envelope import parse_once


def json_records_scan(responses: DataFrame, schema: T.StructType, keys=("seq",), dedup: bool = True) -> DataFrame:
    """One row per JSON object of each 2xx body; a top-level array gives one per object element.

    Columns: ``keys`` then the fields of ``schema``; absent keys and JSON null
    give NULL, and keys not in the schema are ignored.  With ``dedup`` a body
    landed twice under one ``seq`` counts once; repeats are dropped after
    parsing, so only the narrow records are shuffled.
    """
    src = responses.select(*keys, "status_code", "body")
    parsed = parse_once(src.where(status_ok()), schema, name="_p")
    as_array = F.from_json(F.col("body"), T.ArrayType(schema))
    starts_array = F.ltrim(F.col("body")).startswith("[")
    obj = F.struct(*[F.col(f"_p.{f}").alias(f) for f in schema.fieldNames()])
    records = F.when(is_json_object("_p", "body"), F.array(obj)).when(starts_array, as_array)
    narrow = parsed.select(*keys, records.alias("_records"))
    if dedup and "seq" in keys:
        narrow = narrow.dropDuplicates(["seq"])
    rows = narrow.select(*keys, F.explode("_records").alias("r"))
    return rows.where(F.col("r").isNotNull()).select(*keys, *[F.col(f"r.{f}").alias(f) for f in schema.fieldNames()])


def json_files_scan(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON files as rows; an object gives one row and a top-level array one per element.

    Without a schema the union of keys is inferred; missing keys are NULL.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
