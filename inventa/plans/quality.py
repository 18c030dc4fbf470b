"""Data-quality jobs: null-or-empty flags on requested names and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inventa.operators.dependencies import column_dependencies
from inventa.operators.quality import check_columns, null_or_empty_check
from inventa.sources.landed import read_table


def null_or_empty_check_job(spark: SparkSession, root: str) -> DataFrame:
    creations = read_table(spark, root, "workspace_creations").select("seq", "name")
    return null_or_empty_check(creations, "name")


def check_columns_job(spark: SparkSession, root: str) -> DataFrame:
    targets = read_table(spark, root, "refresh_targets").select(
        "workspace_id", "dataset_id", "table_name", "requested_by", "requested_at"
    )
    return check_columns(targets)


def column_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys and dependencies of the landed trigger answers, to choose what to join or merge them on."""
    return column_dependencies(read_table(spark, root, "trigger_responses"))


NULL_OR_EMPTY_CHECK_SQL = """SELECT seq, name, CASE WHEN name IS NULL OR name = '' THEN 'column name is null or empty' END AS name_check
  FROM workspace_creations"""

CHECK_COLUMNS_SQL = "SELECT *, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c}::VARCHAR = '' THEN 'column {c} is null or empty' END AS {c}_check"
    for c in ["workspace_id", "dataset_id", "table_name", "requested_by", "requested_at"]
) + " FROM (SELECT workspace_id, dataset_id, table_name, requested_by, requested_at FROM refresh_targets) t"
