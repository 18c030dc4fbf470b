"""Watching triggered refresh runs as their status polls arrive.

Each landed poll is read and parsed once: a first stream stores the few fields that count, and
everything else, later runs included, works on these narrow rows.

Polls of a run arrive out of order (a poll may land hours after later ones),
so the first terminal poll of a run is only final once no earlier poll can
still arrive.  A second stream keeps, per run, the earliest terminal poll seen so
far (a session-window aggregate) and emits it when the event-time watermark
passes the session; polls later than the allowed lateness are dropped by the
watermark.  Only terminal polls reach the state store, so runs that never
finish hold no state.  Everything runs in the JVM; no Python worker is
involved.

What that stream emits serves readers that follow it.  Once the input is complete,
the runs are settled from all stored rows, so polls that landed later than the
allowed lateness count as well, and runs still held by the watermark appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.config import fresh_dir
from inventa.functions.text import embedded_error_text
from inventa.plans.refresh import REFRESH_COMPLETION_SQL, poll_first_items
from inventa.sources.landed import stream_path
from inventa.streaming.sources import landed_stream, run_available, settle, store_new

LATENESS = "24 hours"
TERMINAL = ("Completed", "Failed")

COMPLETION_COLUMNS = ["datasetId", "runId", "observedAt", "status", "startTime", "endTime"]
ALERT_COLUMNS = ["datasetId", "runId", "workspaceId", "observedAt", "errorText"]
OUTPUT_SCHEMA = (
    "datasetId string, runId string, observedAt timestamp, status string, startTime string, endTime string, "
    "workspaceId string, errorText string"
)


def terminal_candidates(polls: DataFrame) -> DataFrame:
    """Stateless step: polls of a known run whose first item has a terminal status.

    Everything a downstream row needs (times, cleaned error text) is computed
    here, before the stateful step, so the state only holds one small record per run.
    """
    first = poll_first_items(polls).where(F.col("run_id").isNotNull())
    term = first.where(F.col("item.status").isin(*TERMINAL))
    return term.select(
        F.col("dataset_id").alias("datasetId"),
        F.col("run_id").alias("runId"),
        "observed_at",
        "seq",
        F.col("workspace_id").alias("workspaceId"),
        F.col("item.status").alias("status"),
        F.col("item.startTime").alias("startTime"),
        F.col("item.endTime").alias("endTime"),
        embedded_error_text("item.refreshAttempts").alias("errorText"),
    )


def first_terminal(candidates: DataFrame, *window: Column) -> DataFrame:
    """Each run's earliest terminal poll, within each ``window`` if given."""
    first = F.min(F.struct(F.unix_micros("observed_at").alias("t"), "seq", "workspaceId", "status", "startTime", "endTime", "errorText"))
    runs = candidates.groupBy("datasetId", "runId", *window).agg(first.alias("f"))
    return runs.select(
        "datasetId", "runId", F.timestamp_micros("f.t").alias("observedAt"),
        "f.status", "f.startTime", "f.endTime", "f.workspaceId", "f.errorText",
    )


def completion_stream(candidates: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Append-mode stream of each run's first terminal poll, emitted once it is final.

    ``candidates`` is a stream of terminal polls.  Those of a run are grouped in an
    event-time session window whose gap is the allowed lateness, and the session keeps
    only the earliest, a built-in aggregate that combines
    map-side.  A session is emitted, and its state dropped, once the watermark
    passes its end: by then no earlier poll can still count.  Terminal polls
    of one run come within minutes of each other, far inside the gap, so each
    run gives one session.
    """
    return first_terminal(candidates.withWatermark("observed_at", lateness), F.session_window("observed_at", lateness))


def _append_once(batch: DataFrame, table: str) -> None:
    """Append the runs that ``table`` does not hold yet, so each stands once whatever is polled or run again."""
    spark = batch.sparkSession
    fields = [c for c in batch.columns if c not in ("datasetId", "runId")]
    first = batch.groupBy("datasetId", "runId").agg(F.min(F.struct("observedAt", *[c for c in fields if c != "observedAt"])).alias("f"))
    new = first.join(spark.read.schema(OUTPUT_SCHEMA).parquet(table).select("datasetId", "runId"), ["datasetId", "runId"], "left_anti")
    new.select("datasetId", "runId", *[f"f.{c}" for c in fields]).select(*batch.columns).write.mode("append").parquet(table)


def run_completions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
    finish: bool = True,
    status: str | None = None,
) -> DataFrame:
    """Process the poll files available in ``source``; returns every run emitted so far.

    Runs are appended to the Parquet table at ``output/emitted``, each once: a
    run that is there already is not appended again, and the checkpoint makes a
    restart resume where it stopped: it reads only polls that landed since.  With ``finish`` the
    input is treated as complete: the result is settled from the terminal polls stored so far, in
    ``output/polls``, written below ``output/settled`` and returned.  With ``status`` only runs ending in that
    status are kept (alerts on ``'Failed'``).  ``max_files_per_trigger`` bounds a
    micro-batch of the first stream.
    """
    emitted = f"{output}/emitted"
    spark.createDataFrame([], OUTPUT_SCHEMA).write.mode("ignore").parquet(emitted)
    polls = landed_stream(spark, source, schemas.REFRESH_POLLS, file_glob, max_files_per_trigger)
    stored = store_new(terminal_candidates(polls), f"{output}/polls", f"{checkpoint}/polls")
    runs = completion_stream(spark.readStream.schema(stored.schema).parquet(f"{output}/polls"), lateness)
    if status is not None:
        runs = runs.where(F.col("status") == F.lit(status))
    writer = runs.writeStream.foreachBatch(lambda batch, _: _append_once(batch, emitted))
    run_available(writer.option("checkpointLocation", f"{checkpoint}/emitted").outputMode("append").trigger(availableNow=True).start())
    if not finish:
        return spark.read.schema(OUTPUT_SCHEMA).parquet(emitted)
    done = first_terminal(stored)
    if status is not None:
        done = done.where(F.col("status") == F.lit(status))
    return settle(done, output)


# Hourly status counts

def informative_polls(polls: DataFrame) -> DataFrame:
    """Polls with a 2xx answer whose first item has a status: seq, observed_at, run_id, status."""
    first = poll_first_items(polls)
    return first.where(F.col("item.status").isNotNull()).select(
        "seq", "observed_at", "run_id", F.col("item.status").alias("status")
    )


def status_window_stream(informative: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Append-mode stream of hourly poll counts per status, each window emitted once final.

    Copies of a poll (same ``seq``) are dropped within the watermark.  Distinct runs are counted
    exactly with two chained aggregations: first per (window, status, run),
    then per (window, status).
    """
    p = informative.withWatermark("observed_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    per_run = p.groupBy(F.window("observed_at", "1 hour").alias("w"), "status", "run_id").agg(
        F.count("*").alias("n")
    )
    per_window = per_run.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"), "status").agg(
        F.sum("n").alias("polls"), F.count("run_id").alias("runs")
    )
    return per_window.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status",
        F.col("polls").cast("long").alias("polls"), F.col("runs").cast("long").alias("runs"),
    )


def status_windows(informative: DataFrame) -> DataFrame:
    """Batch form of :func:`status_window_stream`."""
    p = informative.dropDuplicates(["seq"])
    w = p.groupBy(F.window("observed_at", "1 hour").alias("w"), "status").agg(
        F.count("*").alias("polls"), F.countDistinct("run_id").alias("runs")
    )
    return w.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "polls", "runs")


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, status string, polls bigint, runs bigint"


def run_status_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
    finish: bool = True,
) -> DataFrame:
    """Process the poll files that landed since the last call; returns every window emitted so far.

    With ``finish`` the input is treated as complete: all windows are settled from the
    informative polls stored so far, in ``output/polls``, written below ``output/settled`` and returned.
    """
    polls = landed_stream(spark, source, schemas.REFRESH_POLLS, file_glob, max_files_per_trigger)
    stored = store_new(informative_polls(polls), f"{output}/polls", f"{checkpoint}/polls")
    query = (
        status_window_stream(spark.readStream.schema(stored.schema).parquet(f"{output}/polls"), lateness)
        .writeStream.format("parquet")
        .option("path", f"{output}/emitted")
        .option("checkpointLocation", f"{checkpoint}/emitted")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    if not finish:
        return spark.read.schema(WINDOW_SCHEMA).parquet(f"{output}/emitted")
    return settle(status_windows(stored), output)


# Entry points over a folder of landed tables.  A run with the ``output`` of an earlier one resumes it.

def refresh_completion_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "refresh_completion")
    runs = run_completions(spark, stream_path(root, "refresh_polls"), out, f"{out}/checkpoint")
    return runs.select(*COMPLETION_COLUMNS)


def refresh_failure_alerts_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "refresh_alerts")
    alerts = run_completions(spark, stream_path(root, "refresh_polls"), out, f"{out}/checkpoint", status="Failed")
    return alerts.select(*ALERT_COLUMNS)


def refresh_status_windows_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    out = output or fresh_dir(spark, "refresh_status_windows")
    return run_status_windows(spark, stream_path(root, "refresh_polls"), out, f"{out}/checkpoint")


# Reference SQL (DuckDB) for the final results of the streams over the whole table.

REFRESH_STATUS_WINDOWS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
  status, count(*) AS polls, count(DISTINCT run_id) AS runs FROM (
  SELECT observed_at, run_id, (body::JSON)->'value'->0->>'status' AS status
  FROM (SELECT DISTINCT ON (seq) * FROM refresh_polls) p
  WHERE status_code BETWEEN 200 AND 299 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) x
  WHERE status IS NOT NULL GROUP BY ALL"""

REFRESH_FAILURE_ALERTS_SQL = f"""SELECT c."datasetId", c."runId", p.workspace_id AS "workspaceId", c."observedAt",
  replace(CASE WHEN json_valid(e) THEN json_extract_string(e, '$.errorDescription') END, '''', '') AS "errorText"
  FROM ({REFRESH_COMPLETION_SQL}) c
  JOIN (SELECT DISTINCT ON (seq) *, json_extract_string(body, '$.value[0].refreshAttempts[0].serviceExceptionJson') AS e
        FROM refresh_polls WHERE json_valid(body)) p
    ON p.dataset_id = c."datasetId" AND p.run_id = c."runId" AND p.observed_at = c."observedAt"
  WHERE c.status = 'Failed'
  QUALIFY row_number() OVER (PARTITION BY c."datasetId", c."runId" ORDER BY p.seq) = 1"""


