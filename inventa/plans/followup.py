"""What became of requested refreshes, from the request to the end of the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.operators.relational import with_next
from inventa.plans.refresh import (
    REFRESH_OUTCOME_SQL,
    UNRESOLVED_REFRESH_TARGETS_SQL,
    completions,
    refresh_outcome,
    unresolved_reason,
    with_target_flags,
)
from inventa.sources.landed import read_table


def refresh_request_followup(
    refresh_targets: DataFrame, workspace_pages: DataFrame, dataset_pages: DataFrame, trigger_responses: DataFrame, refresh_polls: DataFrame
) -> DataFrame:
    """One row per distinct request: why it could not be sent, or the run it led to and how that ended.

    A request belongs to the first trigger of the same workspace, dataset and table that
    is not before it; several requests may share one.  Requests and triggers are put in
    one order by time, so a dataset with very many of both is spread over tasks and no
    request is paired with every trigger.
    """
    requests = refresh_targets.select(
        F.col("workspace_id").alias("workspaceId"), F.col("dataset_id").alias("datasetId"), F.col("table_name").alias("tableName"),
        F.col("requested_by").alias("requestedBy"), F.col("requested_at").alias("requestedAt"),
    ).distinct()
    flagged = with_target_flags(requests, workspace_pages, dataset_pages).withColumn("problem", unresolved_reason())
    outcomes = refresh_outcome(trigger_responses, completions(refresh_polls)).select("workspaceId", "datasetId", "runId", "status", "error")
    triggers = trigger_responses.select(
        F.col("workspace_id").alias("workspaceId"), F.col("dataset_id").alias("datasetId"), F.col("table_name").alias("tableName"),
        F.col("run_id").alias("runId"), F.col("triggered_at").alias("triggeredAt"), "seq",
    ).dropDuplicates(["seq"]).join(outcomes, ["workspaceId", "datasetId", "runId"], "left")

    target = F.to_json(F.struct("workspaceId", "datasetId", "tableName")).alias("target")
    run = F.struct("runId", "triggeredAt", "status", "error").alias("run")
    asked = F.struct(*requests.columns, "problem").alias("asked")
    # a trigger at the very time of a request comes after it, because requests have no seq
    events = flagged.select(target, F.col("requestedAt").alias("at"), F.lit(None).cast("bigint").alias("seq"), asked).unionByName(
        triggers.select(target, F.col("triggeredAt").alias("at"), "seq", run), allowMissingColumns=True
    )
    parts = int(refresh_targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = with_next(events, "target", ["at", "seq"], "run", parts).where(F.col("asked").isNotNull())
    sent = F.col("asked.problem").isNull()
    return found.select("asked.*", *[F.when(sent, F.col(f"next.{c}")).alias(c) for c in ("runId", "triggeredAt", "status", "error")])


def refresh_request_followup_job(spark: SparkSession, root: str) -> DataFrame:
    names = ("refresh_targets", "workspace_pages", "dataset_pages", "trigger_responses", "refresh_polls")
    return refresh_request_followup(*[read_table(spark, root, n) for n in names])


# Reference SQL (DuckDB).

REFRESH_REQUEST_FOLLOWUP_SQL = f"""WITH asked AS (SELECT DISTINCT workspace_id, dataset_id, table_name, requested_by, requested_at FROM refresh_targets),
bad AS ({UNRESOLVED_REFRESH_TARGETS_SQL}),
runs AS ({REFRESH_OUTCOME_SQL}),
firsts AS (SELECT a.*, b.reason, t.run_id, t.triggered_at FROM asked a
  LEFT JOIN bad b ON b."workspaceId" = a.workspace_id AND b."datasetId" = a.dataset_id AND b."tableName" IS NOT DISTINCT FROM a.table_name
  LEFT JOIN trigger_responses t ON b.reason IS NULL AND t.workspace_id = a.workspace_id AND t.dataset_id = a.dataset_id
    AND t.table_name IS NOT DISTINCT FROM a.table_name AND t.triggered_at >= a.requested_at
  QUALIFY row_number() OVER (PARTITION BY a.workspace_id, a.dataset_id, a.table_name, a.requested_by, a.requested_at
    ORDER BY t.triggered_at NULLS LAST, t.seq) = 1)
SELECT f.workspace_id AS "workspaceId", f.dataset_id AS "datasetId", f.table_name AS "tableName", f.requested_by AS "requestedBy",
  f.requested_at AS "requestedAt", f.reason AS problem, f.run_id AS "runId", f.triggered_at AS "triggeredAt", r.status, r.error
FROM firsts f LEFT JOIN runs r ON r."workspaceId" = f.workspace_id AND r."datasetId" = f.dataset_id AND r."runId" = f.run_id"""
