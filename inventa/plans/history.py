"""Analytics over landed refresh histories and schedules.

Refreshes are de-duplicated by (dataset_id, requestId) with an aggregation,
times are read with ``try_cast`` and every per-dataset measure is an
aggregation with map-side combine.  The two order-dependent measures avoid
sorting a whole dataset in one task: gaps compare neighbours in
range-partitioned order and stitch partition boundaries, and peak
concurrency runs a distributed prefix sum; both split even a single busy
dataset or instant across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.config import shared_dir
from inventa.functions.text import embedded_error_text, parse_instant, utc_date
from inventa.operators.relational import max_consecutive_gap, running_total
from inventa.plans import sqltext as _q
from inventa.plans.inventory import dataset_items
from inventa.plans.refresh import distinct_refreshes, history_items, latest_schedules, refresh_schedule
from inventa.sources.landed import read_table, resolve_snapshot, snapshot_literal


def _micros(c):
    return F.unix_micros(c)


def error_messages(refresh_history: DataFrame) -> DataFrame:
    """Failed refreshes (one per dataset and requestId) with readable error text.

    The text is read from each copy before aggregating, so the shuffle
    carries one short string per refresh instead of its attempt list.
    """
    items = history_items(refresh_history).where(F.col("status") == "Failed")
    text = embedded_error_text("refreshAttempts").alias("errorText")
    best = items.groupBy("dataset_id", "requestId").agg(F.max(F.struct("seq", "pos", "startTime", text)).alias("b"))
    return best.select(
        F.col("dataset_id").alias("datasetId"),
        "requestId",
        F.col("b.startTime").alias("startTime"),
        F.col("b.errorText").alias("errorText"),
    )


def failure_rate(refreshes: DataFrame) -> DataFrame:
    finished = refreshes.where(F.col("status").isin("Completed", "Failed"))
    agg = finished.groupBy("dataset_id").agg(
        F.count("*").alias("finished"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("failed"),
    )
    return agg.select(
        F.col("dataset_id").alias("datasetId"), "finished", "failed",
        (F.col("failed") / F.col("finished")).cast("double").alias("failure_rate"),
    )


def completed_durations(refreshes: DataFrame) -> DataFrame:
    """Completed refreshes whose both times read, with duration in seconds."""
    t0, t1 = parse_instant("startTime"), parse_instant("endTime")
    done = refreshes.where(F.col("status") == "Completed").select(
        "dataset_id", "refreshType", t0.alias("t0"), t1.alias("t1")
    ).where(F.col("t0").isNotNull() & F.col("t1").isNotNull())
    return done.withColumn("seconds", (_micros("t1") - _micros("t0")) / F.lit(1_000_000.0))


def duration_stats(refreshes: DataFrame) -> DataFrame:
    d = completed_durations(refreshes)
    return d.groupBy("dataset_id").agg(
        F.count("*").alias("completed"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    ).withColumnRenamed("dataset_id", "datasetId")


def duration_quantiles(refreshes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 per refresh type (rank error about n / accuracy)."""
    d = completed_durations(refreshes)
    agg = d.groupBy("refreshType").agg(
        F.count("*").alias("refreshes"),
        F.percentile_approx("seconds", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select(
        "refreshType", "refreshes",
        F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"),
    )


def daily_dataset_estimate(refreshes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact refresh count and a HyperLogLog estimate of distinct datasets."""
    t = parse_instant("startTime")
    r = refreshes.select("dataset_id", t.alias("t")).where(F.col("t").isNotNull())
    return r.groupBy(utc_date("t").alias("refresh_day")).agg(
        F.count("*").alias("refreshes"),
        F.approx_count_distinct("dataset_id", rsd).alias("datasets_estimate"),
    )


def top_failing(refreshes: DataFrame, k: int = 20) -> DataFrame:
    """The k datasets with most failed refreshes (ties by dataset id)."""
    failed = refreshes.where(F.col("status") == "Failed").groupBy("dataset_id").agg(F.count("*").alias("failed"))
    top = failed.orderBy(F.col("failed").desc(), F.col("dataset_id").asc()).limit(k)
    w = Window.orderBy(F.col("failed").desc(), F.col("dataset_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), F.col("dataset_id").alias("datasetId"), "failed")


def error_catalog(messages: DataFrame) -> DataFrame:
    m = messages.where(F.col("errorText").isNotNull())
    return m.groupBy("errorText").agg(
        F.count("*").alias("refreshes"), F.countDistinct("datasetId").alias("datasets")
    )


def refreshable_candidates(dataset_pages: DataFrame, snapshot=None) -> DataFrame:
    items = dataset_items(dataset_pages, snapshot, dedup=False)
    return items.where(F.col("isRefreshable") == F.lit(True)).select(F.col("id").alias("datasetId")).distinct()


def stale(dataset_pages: DataFrame, refresh_history: DataFrame, at=None, days: int = 7) -> DataFrame:
    """Refreshable datasets of the latest snapshot without a completed refresh in the ``days`` before ``at``.

    ``at`` defaults to the time of that snapshot.
    """
    micros = resolve_snapshot(dataset_pages, at)
    cand = refreshable_candidates(dataset_pages)
    done = history_items(refresh_history, attempts=False).where(F.col("status") == "Completed")
    last = done.groupBy(F.col("dataset_id").alias("datasetId")).agg(F.max(parse_instant("endTime")).alias("last_completed"))
    cutoff = snapshot_literal(micros) - F.expr(f"INTERVAL {int(days)} DAYS")
    j = cand.join(last, "datasetId", "left")
    return j.where(F.col("last_completed").isNull() | (F.col("last_completed") < cutoff))


def unscheduled(dataset_pages: DataFrame, schedule_bodies: DataFrame) -> DataFrame:
    cand = refreshable_candidates(dataset_pages)
    sched = refresh_schedule(schedule_bodies).withColumn("_has", F.lit(True))
    j = cand.join(sched, "datasetId", "left")
    incomplete = F.col("days").isNull() | (F.col("days") == "") | F.col("times").isNull() | (F.col("times") == "")
    reason = F.when(F.col("_has").isNull(), F.lit("no_schedule")).otherwise(F.lit("incomplete_schedule"))
    return j.where(F.col("_has").isNull() | incomplete).select("datasetId", reason.alias("reason"))


def schedule_slots(schedule_bodies: DataFrame) -> DataFrame:
    """Distinct (dataset_id, day, time) slots of each dataset's latest schedule."""
    s = latest_schedules(schedule_bodies)
    days = s.select("dataset_id", F.explode("days").alias("slot_day"), "times").where(F.col("slot_day").isNotNull())
    slots = days.select("dataset_id", "slot_day", F.explode("times").alias("slot_time")).where(F.col("slot_time").isNotNull())
    return slots.distinct()


def slot_load(schedule_bodies: DataFrame) -> DataFrame:
    return schedule_slots(schedule_bodies).groupBy("slot_day", "slot_time").agg(F.count("*").alias("datasets"))


def peak_concurrency(refreshes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per UTC day, the most refreshes running at one instant.

    Each interval ``[start, end)`` is cut at midnights, so every day it
    overlaps has events of its own.  Starts count +1 and ends -1; ordered by
    time with ends first at equal times, the running total after each event
    is the number of intervals running there, and a day's peak is the largest
    running total among its events.  The running total is a distributed
    prefix sum (:func:`running_total`), so a busy hour or instant is spread
    over many tasks instead of being sorted in one.
    """
    spark = refreshes.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    day = 86_400_000_000
    t0, t1 = parse_instant("startTime"), parse_instant("endTime")
    iv = refreshes.select(_micros(t0).alias("s"), _micros(t1).alias("e")).where(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") > F.col("s"))
    )
    first, last = F.floor(F.col("s") / day), F.floor((F.col("e") - 1) / day)
    pieces = iv.select("s", "e", F.explode(F.sequence(first, last)).alias("d"))
    lo = F.greatest(F.col("s"), F.col("d") * day)
    hi = F.least(F.col("e"), (F.col("d") + 1) * day)
    events = pieces.select(
        F.explode(F.array(F.struct(lo.alias("t"), F.lit(1).alias("delta")), F.struct(hi.alias("t"), F.lit(-1).alias("delta"))))
        .alias("ev")
    ).select("ev.t", "ev.delta")
    running = running_total(events, ["t", "delta"], "delta", parts, "n")
    refresh_day = utc_date(F.timestamp_micros("t"))
    # a peak is reached when a refresh starts; ends at midnight belong to the day before
    return running.where("delta > 0").groupBy(refresh_day.alias("refresh_day")).agg(F.max("n").cast("long").alias("peak"))


def refresh_gaps(refreshes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per dataset with two or more completed refreshes, the longest gap between starts.

    Uses :func:`max_consecutive_gap`, which range-partitions the starts, so a
    dataset holding a large share of all refreshes is never sorted in one task.
    """
    spark = refreshes.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    t = parse_instant("startTime")
    r = refreshes.where(F.col("status") == "Completed").select("dataset_id", _micros(t).alias("t"))
    g = max_consecutive_gap(r, "dataset_id", "t", parts)
    return g.where(F.col("n") >= 2).select(
        F.col("dataset_id").alias("datasetId"),
        F.col("n").cast("long").alias("completed"),
        (F.col("max_gap") / F.lit(3_600_000_000.0)).alias("max_gap_hours"),
    )


# Entry points

def _refreshes(spark: SparkSession, root: str) -> DataFrame:
    return distinct_refreshes(read_table(spark, root, "refresh_history"))


def refresh_error_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return error_messages(read_table(spark, root, "refresh_history"))


def refresh_failure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_rate(_refreshes(spark, root))


def refresh_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_stats(_refreshes(spark, root))


def refresh_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_quantiles(_refreshes(spark, root))


def daily_refreshed_datasets_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_dataset_estimate(_refreshes(spark, root))


def top_failing_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return top_failing(_refreshes(spark, root))


def error_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return error_catalog(refresh_error_messages_job(spark, root))


def stale_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return stale(read_table(spark, root, "dataset_pages"), read_table(spark, root, "refresh_history"))


def unscheduled_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return unscheduled(read_table(spark, root, "dataset_pages"), read_table(spark, root, "schedule_bodies"))


def schedule_slot_load_job(spark: SparkSession, root: str) -> DataFrame:
    return slot_load(read_table(spark, root, "schedule_bodies"))


def peak_refresh_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_concurrency(_refreshes(spark, root))


def refresh_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_gaps(_refreshes(spark, root))


# Reference SQL (DuckDB).

_H = _q.items(_q.usable("refresh_history", dedup=False), "workspace_id, dataset_id, seq", {**_q.REFRESH_FIELDS})
_HJ = f"""SELECT workspace_id, dataset_id, seq, pos, (j->'value')->(pos) AS it FROM (
  SELECT *, unnest(range(coalesce(json_array_length(j->'value'), 0)::BIGINT)) AS pos FROM ({_q.usable('refresh_history', dedup=False)}) u) x"""
_R = f"""SELECT DISTINCT ON (dataset_id, "requestId") * FROM ({_H}) h"""

REFRESH_ERROR_MESSAGES_SQL = f"""SELECT DISTINCT ON (dataset_id, "requestId") dataset_id AS "datasetId", it->>'requestId' AS "requestId",
  it->>'startTime' AS "startTime",
  CASE WHEN json_valid((it->'refreshAttempts')->0->>'serviceExceptionJson')
       AND json_type(((it->'refreshAttempts')->0->>'serviceExceptionJson')::JSON) = 'OBJECT'
       THEN replace((((it->'refreshAttempts')->0->>'serviceExceptionJson')::JSON)->>'errorDescription', '''', '') END AS "errorText"
  FROM ({_HJ}) h WHERE it->>'status' = 'Failed'"""

REFRESH_FAILURE_RATE_SQL = f"""SELECT dataset_id AS "datasetId", count(*) AS finished, count(*) FILTER (WHERE status = 'Failed') AS failed,
  (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate
  FROM ({_R}) r WHERE status IN ('Completed', 'Failed') GROUP BY dataset_id"""

_DUR = f"""SELECT dataset_id, "refreshType",
  (epoch_us({_q.instant('"endTime"')}) - epoch_us({_q.instant('"startTime"')})) / 1000000.0 AS seconds
  FROM ({_R}) r WHERE status = 'Completed' AND {_q.instant('"startTime"')} IS NOT NULL AND {_q.instant('"endTime"')} IS NOT NULL"""

REFRESH_DURATION_STATS_SQL = f"""SELECT dataset_id AS "datasetId", count(*) AS completed, avg(seconds) AS mean_seconds,
  max(seconds) AS max_seconds FROM ({_DUR}) d GROUP BY dataset_id"""

TOP_FAILING_DATASETS_SQL = f"""SELECT (row_number() OVER (ORDER BY failed DESC, dataset_id))::INTEGER AS place, dataset_id AS "datasetId", failed FROM (
  SELECT dataset_id, count(*) AS failed FROM ({_R}) r WHERE status = 'Failed' GROUP BY dataset_id) f
  ORDER BY failed DESC, dataset_id LIMIT 20"""

ERROR_CATALOG_SQL = f"""SELECT "errorText", count(*) AS refreshes, count(DISTINCT "datasetId") AS datasets
  FROM ({REFRESH_ERROR_MESSAGES_SQL}) m WHERE "errorText" IS NOT NULL GROUP BY "errorText" """

_CAND = f"""SELECT DISTINCT id AS "datasetId" FROM ({_q.snapshot_items('dataset_pages', _q.DATASET_FIELDS, 'workspace_id, seq', dedup=False)}) d
  WHERE "isRefreshable" = true"""

STALE_DATASETS_SQL = f"""SELECT c."datasetId", l.last_completed FROM ({_CAND}) c LEFT JOIN (
  SELECT dataset_id, max({_q.instant('"endTime"')}) AS last_completed FROM ({_H}) h WHERE status = 'Completed' GROUP BY dataset_id) l
  ON l.dataset_id = c."datasetId"
  WHERE l.last_completed IS NULL OR l.last_completed < (SELECT max(snapshot_at) FROM dataset_pages) - INTERVAL 7 DAY"""

_SCHEDULE = f"""SELECT dataset_id, arg_max_null(j, seq) AS j FROM ({_q.usable('schedule_bodies', dedup=False)}) u GROUP BY dataset_id"""


def _sched_join(field: str, sep: str) -> str:
    arr = f"j->'{field}'"
    return (
        f"CASE WHEN json_type({arr}) = 'ARRAY' THEN coalesce(array_to_string(list_filter("
        f"from_json({arr}, '[\"VARCHAR\"]'), lambda x: x IS NOT NULL), '{sep}'), '') END"
    )


UNSCHEDULED_DATASETS_SQL = f"""SELECT c."datasetId", CASE WHEN s.dataset_id IS NULL THEN 'no_schedule' ELSE 'incomplete_schedule' END AS reason
  FROM ({_CAND}) c LEFT JOIN (SELECT dataset_id, {_sched_join('days', ', ')} AS days, {_sched_join('times', '; ')} AS times FROM ({_SCHEDULE}) x) s
  ON s.dataset_id = c."datasetId"
  WHERE s.dataset_id IS NULL OR coalesce(s.days, '') = '' OR coalesce(s.times, '') = ''"""

SCHEDULE_SLOT_LOAD_SQL = f"""SELECT slot_day, slot_time, count(DISTINCT dataset_id) AS datasets FROM (
  SELECT dataset_id, unnest(from_json(j->'days', '["VARCHAR"]')) AS slot_day, from_json(j->'times', '["VARCHAR"]') AS ts FROM ({_SCHEDULE}) s) d,
  (SELECT unnest(ts) AS slot_time) t WHERE slot_day IS NOT NULL AND slot_time IS NOT NULL GROUP BY ALL"""

DAILY_REFRESH_COUNTS_SQL = f"""SELECT {_q.instant('"startTime"')}::DATE AS refresh_day, count(*) AS refreshes, count(DISTINCT dataset_id) AS datasets_estimate
  FROM ({_R}) r WHERE {_q.instant('"startTime"')} IS NOT NULL GROUP BY ALL"""

REFRESH_GAPS_SQL = f"""SELECT dataset_id AS "datasetId", count(*) AS completed, max(gap) / 3600000000.0 AS max_gap_hours FROM (
  SELECT dataset_id, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY dataset_id ORDER BY t) AS gap FROM (
  SELECT dataset_id, {_q.instant('"startTime"')} AS t FROM ({_R}) r WHERE status = 'Completed') x WHERE t IS NOT NULL) g
  GROUP BY dataset_id HAVING count(*) >= 2"""

_REFRESH_TIMES = f"""SELECT {_q.instant('v.s')} AS s, {_q.instant('v.e')} AS e FROM (
  SELECT dataset_id, "requestId", arg_max(struct_pack(s := "startTime", e := "endTime"), seq * 1000000 + pos) AS v
  FROM ({_q.items(_q.usable('refresh_history', dedup=False, error_key_allowed=True), 'dataset_id, seq', _q.REFRESH_FIELDS)}) h
  GROUP BY ALL) r"""

PEAK_REFRESH_CONCURRENCY_SQL = f"""WITH iv AS (SELECT s, e FROM ({_REFRESH_TIMES}) t
    WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
  days AS (SELECT s, e, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d FROM iv),
  pieces AS (SELECT d, greatest(s, d) AS ps, least(e, d + INTERVAL 1 DAY) AS pe FROM days),
  ev AS (SELECT d, ps AS t, 1 AS dv FROM pieces UNION ALL SELECT d, pe, -1 FROM pieces),
  run AS (SELECT d, sum(dv) OVER (PARTITION BY d ORDER BY t, dv ROWS UNBOUNDED PRECEDING) AS n FROM ev)
  SELECT d::DATE AS refresh_day, max(n) AS peak FROM run GROUP BY 1"""
