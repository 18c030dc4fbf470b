"""Which columns of a table determine which others.

A set of columns determines another column when adding that column makes no further distinct
combination of values.  So all answers follow from numbers of distinct combinations, which Spark counts for many
sets of columns in one pass.  Sets grow by one column at a time.  A set with a column that the others
determine has as many combinations as without it, and a key cannot gain any, so neither is counted or extended.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.operators.relational import own_shuffle
from inventa.sources.inline import inline_table

_RESULT = T.StructType([T.StructField("determinant", T.StringType()), T.StructField("dependent", T.StringType()), T.StructField("is_key", T.BooleanType())])
#: Sets of columns counted in one pass; texts longer than this are compared by their SHA-256.
SETS, LONG_TEXT = 24, 64


def _comparable(field: T.StructField, name: str):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        raw = c.cast("binary")
        return F.when(F.length(raw) > LONG_TEXT, F.unhex(F.sha2(raw, 256))).otherwise(F.concat(F.lit(b"="), raw)).alias(name)
    return c.alias(name)


def _count(rows: DataFrame, sets: list[frozenset[int]]) -> dict[frozenset[int], int]:
    """Distinct combinations of values in each set of columns."""
    found = {}
    for start in range(0, len(sets), SETS):
        some = sets[start : start + SETS]
        used = sorted(set().union(*some))
        combos = rows.groupingSets([[F.col(f"c{i}") for i in sorted(s)] for s in some], *[F.col(f"c{i}") for i in used]).agg(F.grouping_id().alias("g"))
        # bit by bit, the first column highest: 1 for a column outside the set
        number = {sum(1 << (len(used) - 1 - k) for k, i in enumerate(used) if i not in s): s for s in some}
        found |= {number[r["g"]]: r["n"] for r in combos.groupBy("g").agg(F.count("*").alias("n")).collect()}
    return found


def column_dependencies(df: DataFrame, most_columns: int | None = None) -> DataFrame:
    """``determinant, dependent, is_key``: the least sets of columns that determine a further one.

    Names in ``determinant`` are joined with ``', '`` in table order; it is ``''`` for a column with one value throughout.
    ``is_key`` tells whether the set determines all columns.  NULL equals NULL.  In a table without rows the empty set determines all.
    ``most_columns`` bounds the size of a determinant for wide tables, where the number of sets can explode.
    Columns of a type that Spark cannot group by, such as maps, are not accepted.
    """
    names = df.columns
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names: {names}")
    everything = range(len(names))
    rows = own_shuffle(df.select(*[_comparable(f, f"c{i}") for i, f in enumerate(df.schema.fields)]).distinct())
    total = rows.count()
    counts = {frozenset(): min(total, 1)}

    def combos(s: frozenset[int]) -> int:
        if s not in counts:  # some column of s follows from the others, or they are a key
            counts[s] = max(combos(s - {i}) for i in s)
        return counts[s]

    out, level = [], [frozenset()]
    while level and (most_columns is None or len(level[0]) <= most_columns):
        open_ = {s for s in level if counts[s] < total}
        larger = {s | {i} for s in open_ for i in everything if i not in s}
        larger = sorted((s for s in larger if all(s - {i} in open_ for i in s)), key=sorted)
        counts |= _count(rows, larger)
        for s in level:
            for a in everything:
                if a not in s and _determines(combos, s, a) and not any(_determines(combos, s - {i}, a) for i in s):
                    out.append((_joined(names, s), names[a], counts[s] == total))
        level = [s for s in larger if all(counts[s] > counts[s - {i}] for i in s)]
    return inline_table(df.sparkSession, out, _RESULT)


def _determines(combos, s: frozenset[int], a: int) -> bool:
    return combos(s | {a}) == combos(s)


def _joined(names: list[str], s: Iterable[int]) -> str:
    return ", ".join(names[i] for i in sorted(s))
