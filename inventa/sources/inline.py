"""Small literal tables, such as parameter lists and examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """The rows as literals unpacked in the JVM: no Python worker is started."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def inline_table(spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str] | T.StructType) -> DataFrame:
    """Literal rows as a relation; NULLs allowed.

    With a schema the rows are typed by it.  With column names only, a column
    whose non-NULL values are all integers is a ``bigint`` column, all booleans
    a ``boolean`` column, all floats (or floats and integers) a ``double``
    column; any other mix, such as numbers and text together, becomes text.
    Names must be distinct.  The rows become literals in the plan, so this is
    meant for small tables (parameters, summaries, examples).
    """
    if isinstance(columns, T.StructType):
        return _literal_rows(spark, [tuple(r) for r in rows], columns)
    names = list(columns)
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names: {names}")
    fields = []
    for i, name in enumerate(names):
        values = [r[i] for r in rows if r[i] is not None]
        if values and all(isinstance(v, bool) for v in values):
            kind = T.BooleanType()
        elif values and all(isinstance(v, int) and not isinstance(v, bool) for v in values):
            kind = T.LongType()
        elif values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
            kind = T.DoubleType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(name, kind))
    schema = T.StructType(fields)

    def convert(v, kind):
        if v is None:
            return None
        if isinstance(kind, T.StringType):
            return v if isinstance(v, str) else str(v)
        if isinstance(kind, T.DoubleType):
            return float(v)
        return v

    typed = [tuple(convert(r[i], f.dataType) for i, f in enumerate(fields)) for r in rows]
    return _literal_rows(spark, typed, schema)
