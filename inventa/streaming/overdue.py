"""Alerts on accepted refresh runs that have no final status in time.

Two streams are joined: accepted triggers, and the polls that tell a run's status.  The join is
bounded in time (polls up to the deadline after the trigger), so Spark drops the state of
both sides as event time moves on.  A run without any poll stays in the result of the
outer join.  Per run, the latest status and whether one was final are kept, and runs without a final
one are appended to the alerts, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.config import fresh_dir
from inventa.operators.relational import own_shuffle
from inventa.plans.refresh import TERMINAL, poll_first_items
from inventa.sources.landed import stream_path
from inventa.streaming.sources import landed_files, landed_stream, run_available, settle

LATENESS, DEADLINE = "24 hours", "12 hours"
ALERTS = "datasetId string, runId string, workspaceId string, triggeredAt timestamp, dueAt timestamp, lastStatus string"


def _after(instant: str | Column, duration: str) -> Column:
    return (F.col(instant) if isinstance(instant, str) else instant) + F.expr(f"INTERVAL {duration}")


def _statuses(polls: DataFrame) -> DataFrame:
    """Polls that tell a run's status."""
    first = poll_first_items(polls).where(F.col("run_id").isNotNull() & F.col("item.status").isNotNull())
    return first.select("dataset_id", "run_id", "observed_at", F.col("seq").alias("poll_seq"), F.col("item.status").alias("status"))


def _ended() -> Column:
    return F.coalesce(F.max(F.col("status").isin(*TERMINAL)), F.lit(False))


def _latest() -> Column:
    """The latest status; a run without polls has none."""
    return F.max(F.when(F.col("status").isNotNull(), F.struct(F.unix_micros("observed_at").alias("t"), "poll_seq", "status")))["status"]


def overdue_runs(triggers: DataFrame, polls: DataFrame, deadline: str = DEADLINE) -> DataFrame:
    """Every run without a final status up to its deadline, as far as polls reach beyond it.

    Triggers of the same run count as the earliest; polls may have landed at any time.
    """
    runs = triggers.where("status_code = 202").groupBy("dataset_id", "run_id").agg(F.min(F.struct("triggered_at", "seq", "workspace_id")).alias("t"))
    runs = runs.select("dataset_id", "run_id", "t.workspace_id", "t.triggered_at", _after(F.col("t.triggered_at"), deadline).alias("due_at"))
    newest = polls.agg(F.max("observed_at")).first()[0]  # one value
    runs = own_shuffle(runs.where(F.col("due_at") < F.lit(newest).cast("timestamp")))
    told = _statuses(polls).join(runs, ["dataset_id", "run_id"]).where("observed_at <= due_at")
    told = told.groupBy("dataset_id", "run_id").agg(_latest().alias("lastStatus"), _ended().alias("ended"))
    return runs.join(told, ["dataset_id", "run_id"], "left").where("ended is null or not ended").select(
        F.col("dataset_id").alias("datasetId"), F.col("run_id").alias("runId"), F.col("workspace_id").alias("workspaceId"),
        F.col("triggered_at").alias("triggeredAt"), F.col("due_at").alias("dueAt"), "lastStatus",
    )


def overdue_stream(triggers: DataFrame, polls: DataFrame, deadline: str = DEADLINE, lateness: str = LATENESS) -> DataFrame:
    """The same over two streams, in append mode: a run appears once event time is ``lateness`` past its deadline."""
    runs = triggers.where("status_code = 202").select(
        F.col("dataset_id").alias("datasetId"), F.col("run_id").alias("runId"), "workspace_id", "triggered_at", "seq"
    ).withWatermark("triggered_at", lateness)
    told = _statuses(polls.withWatermark("observed_at", lateness))
    same = (F.col("datasetId") == F.col("dataset_id")) & (F.col("runId") == F.col("run_id"))
    within = (F.col("observed_at") >= _after("triggered_at", "0 hours")) & (F.col("observed_at") <= _after("triggered_at", deadline))
    joined = runs.join(told, same & within, "left_outer")
    first = F.min(F.struct(F.unix_micros("triggered_at").alias("t"), "seq", "workspace_id")).alias("first")
    by_run = joined.groupBy(F.window("triggered_at", "1 hour"), "datasetId", "runId").agg(first, _latest().alias("lastStatus"), _ended().alias("ended"))
    at = F.timestamp_micros("first.t")
    return by_run.where("not ended").select(
        "datasetId", "runId", F.col("first.workspace_id").alias("workspaceId"), at.alias("triggeredAt"), _after(at, deadline).alias("dueAt"), "lastStatus"
    )


def _append_new(batch: DataFrame, table: str) -> None:
    """Append the runs that have no alert yet, so a repeated micro-batch repeats none."""
    known = batch.sparkSession.read.schema(ALERTS).parquet(table).select("datasetId", "runId")
    once = batch.groupBy("datasetId", "runId").agg(F.min(F.struct("triggeredAt", "workspaceId", "dueAt", "lastStatus")).alias("a"))
    new = once.join(known, ["datasetId", "runId"], "left_anti").select("datasetId", "runId", "a.workspaceId", "a.triggeredAt", "a.dueAt", "a.lastStatus")
    new.write.mode("append").parquet(table)


def run_overdue_alerts(
    spark: SparkSession, triggers: str, polls: str, output: str, *, deadline: str = DEADLINE, lateness: str = LATENESS,
    max_files_per_trigger: int | None = None, finish: bool = True,
) -> DataFrame:
    """Process what has landed in the two folders; returns all alerts so far.

    Alerts go to ``output/emitted``, each run once, and ``output/checkpoint`` lets a later call go on where this
    one stopped.  With ``finish`` the input is complete: the result is settled from both whole tables,
    including runs whose polls landed later than ``lateness`` allows, written below ``output/settled`` and returned.
    """
    emitted = f"{output}/emitted"
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(emitted)
    stream = lambda path, schema: landed_stream(spark, path, schema, None, max_files_per_trigger)
    alerts = overdue_stream(stream(triggers, schemas.TRIGGER_RESPONSES), stream(polls, schemas.REFRESH_POLLS), deadline, lateness)
    writer = alerts.writeStream.foreachBatch(lambda batch, _: _append_new(batch, emitted)).option("checkpointLocation", f"{output}/checkpoint")
    run_available(writer.outputMode("append").trigger(availableNow=True).start())
    if not finish:
        return spark.read.schema(ALERTS).parquet(emitted)
    return settle(overdue_runs(landed_files(spark, triggers, schemas.TRIGGER_RESPONSES), landed_files(spark, polls, schemas.REFRESH_POLLS), deadline), output)


def refresh_overdue_alerts_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Alerts on all landed runs; with the ``output`` of an earlier run, its stream goes on from there."""
    out = output or fresh_dir(spark, "refresh_overdue")
    return run_overdue_alerts(spark, stream_path(root, "trigger_responses"), stream_path(root, "refresh_polls"), out)


# Reference SQL (DuckDB) for the final result.

REFRESH_OVERDUE_ALERTS_SQL = """WITH runs AS (
  SELECT dataset_id, run_id, workspace_id, triggered_at, triggered_at + INTERVAL 12 HOUR AS due FROM trigger_responses WHERE status_code = 202
  QUALIFY row_number() OVER (PARTITION BY dataset_id, run_id ORDER BY triggered_at, seq) = 1),
told AS (SELECT dataset_id, run_id, observed_at, seq, (body::JSON)->'value'->0->>'status' AS status FROM refresh_polls
  WHERE status_code BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error')),
last AS (SELECT r.dataset_id, r.run_id, arg_max(status, struct_pack(t := observed_at, s := seq)) AS status,
  bool_or(status IN ('Completed', 'Failed')) AS ended
  FROM runs r JOIN told t ON r.dataset_id = t.dataset_id AND r.run_id = t.run_id AND observed_at <= due WHERE status IS NOT NULL GROUP BY ALL)
SELECT r.dataset_id AS "datasetId", r.run_id AS "runId", workspace_id AS "workspaceId", triggered_at AS "triggeredAt", due AS "dueAt", l.status AS "lastStatus"
FROM runs r LEFT JOIN last l ON r.dataset_id = l.dataset_id AND r.run_id = l.run_id
WHERE NOT coalesce(ended, false) AND due < (SELECT max(observed_at) FROM refresh_polls)"""
