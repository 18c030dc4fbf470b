"""Null-or-empty checks as native column expressions (no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_or_empty(column: str) -> Column:
    """``'column <name> is null or empty'`` for NULL or ``''`` (read as text), else NULL.

    White space, ``'0'``, ``False`` and NaN pass.
    """
    c = F.col(f"`{column}`")
    bad = c.isNull() | (c.cast("string") == F.lit(""))
    return F.when(bad, F.lit(f"column {column} is null or empty"))


def null_or_empty_check(df: DataFrame, column: str) -> DataFrame:
    """Adds ``<column>_check``."""
    return df.withColumn(f"{column}_check", null_or_empty(column))


def check_columns(df: DataFrame, columns: Sequence[str | int] | None = None) -> DataFrame:
    """Adds a check column per chosen column (by name or position; default all).

    The check columns follow the input columns, in the order chosen.
    """
    names = df.columns
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names: {names}")
    chosen = names if columns is None else [names[c] if isinstance(c, int) else c for c in columns]
    missing = [c for c in chosen if c not in names]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in names], *[null_or_empty(c).alias(f"{c}_check") for c in chosen])
