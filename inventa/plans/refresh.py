"""Refresh schedules, refresh histories, refresh requests and run outcomes.

Per-key picks ("latest", "first terminal") are aggregations over ordered
structs rather than windows, so partial aggregation runs map-side and one hot
dataset never sorts all of its rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa import schemas
from inventa.functions.text import embedded_error_text, endpoint_url, join_array, parse_instant
from inventa.operators.envelope import envelope_unnest, parse_once, usable_payloads
from inventa.operators.relational import own_shuffle
from inventa.plans import sqltext as _q
from inventa.plans.inventory import dataset_items, workspace_items
from inventa.sources.landed import read_table

DATASET_KEYS = ("workspace_id", "dataset_id", "seq")


# Schedules

def refresh_schedule(schedule_bodies: DataFrame) -> DataFrame:
    """One row per dataset from its usable schedule response with the greatest seq.

    ``days`` joined with ``', '`` and ``times`` with ``'; '``, in the given order.
    """
    bodies = usable_payloads(
        schedule_bodies.select(*DATASET_KEYS, "status_code", "body"),
        schemas.SCHEDULE_BODY, DATASET_KEYS, envelope=False, dedup=False,
    )
    last = bodies.groupBy("dataset_id").agg(F.max(F.struct("seq", "days", "times")).alias("s"))
    return last.select(
        F.col("dataset_id").alias("datasetId"),
        join_array("s.days", ", ").alias("days"),
        join_array("s.times", "; ").alias("times"),
    )


def latest_schedules(schedule_bodies: DataFrame, *more: str) -> DataFrame:
    """dataset_id with the days, times, enabled flag and time zone of its latest usable schedule, and ``more`` keys of that answer."""
    bodies = usable_payloads(
        schedule_bodies.select(*DATASET_KEYS, "status_code", "body"),
        schemas.SCHEDULE_BODY, DATASET_KEYS, envelope=False, dedup=False,
    )
    last = bodies.groupBy("dataset_id").agg(F.max(F.struct("seq", "days", "times", "enabled", "localTimeZoneId", *more)).alias("s"))
    return last.select("dataset_id", "s.days", "s.times", "s.enabled", "s.localTimeZoneId", *[f"s.{c}" for c in more])


# Histories

def history_items(refresh_history: DataFrame, dedup: bool = False, attempts: bool = True) -> DataFrame:
    """Refresh items of usable history responses with their dataset, seq and pos.

    With ``attempts=False`` the attempt lists are not parsed at all.
    """
    cols = refresh_history.select(*DATASET_KEYS, "status_code", "body")
    schema = schemas.REFRESH_ITEM if attempts else schemas.REFRESH_ITEM_BRIEF
    return envelope_unnest(cols, schema, DATASET_KEYS, dedup=dedup)


def latest_refresh(refresh_history: DataFrame) -> DataFrame:
    """The newest refresh of each dataset.

    Ranked by ``startTime`` read as an instant (unreadable last), then greater
    seq, then lower position.  Text fields are copied as landed.
    """
    items = history_items(refresh_history, attempts=False).withColumn("_t", parse_instant("startTime"))
    rank = F.struct(
        F.col("_t").isNotNull().alias("has_t"), F.col("_t"), F.col("seq"), (-F.col("pos")).alias("npos"),
        "endTime", "refreshType", "startTime", "status",
    )
    best = items.groupBy("dataset_id").agg(F.max(rank).alias("b"))
    return best.select("dataset_id", "b.endTime", "b.refreshType", "b.startTime", "b.status")


def distinct_refreshes(refresh_history: DataFrame) -> DataFrame:
    """One row per (dataset_id, requestId): the copy from the latest response."""
    items = history_items(refresh_history, attempts=False)
    fields = ["workspace_id", "refreshType", "startTime", "endTime", "status"]
    best = items.groupBy("dataset_id", "requestId").agg(F.max(F.struct("seq", "pos", *fields)).alias("b"))
    return best.select("dataset_id", "requestId", *[F.col(f"b.{f}").alias(f) for f in fields])


# Requests

def _targets(refresh_targets: DataFrame) -> DataFrame:
    return refresh_targets.select(
        F.col("workspace_id").alias("workspaceId"),
        F.col("dataset_id").alias("datasetId"),
        F.col("table_name").alias("tableName"),
    ).distinct()


def resolve_workspaces(targets: DataFrame, workspace_ids: DataFrame) -> DataFrame:
    """Adds ``resolvedWorkspaceId``: the target's ``workspaceId`` when it is a listed id, else NULL.

    ``workspace_ids`` has a ``workspaceId`` column (repeats allowed).  Every
    target row is kept; the ids are de-duplicated before the join, so a
    repeated listing never multiplies targets.
    """
    ids = workspace_ids.select(F.col("workspaceId").alias("resolvedWorkspaceId")).where(
        F.col("resolvedWorkspaceId").isNotNull()
    ).distinct()
    ids = own_shuffle(ids)
    return targets.join(ids, targets["workspaceId"] == ids["resolvedWorkspaceId"], "left")


def resolve_refreshable(targets: DataFrame, datasets: DataFrame) -> DataFrame:
    """Adds ``resolvedDatasetId``: the target's ``datasetId`` when a dataset item with that id and
    ``isRefreshable`` true is listed under the target's workspace, else NULL.

    ``datasets`` has ``workspace_id`` (the workspace asked for), ``id`` and
    ``isRefreshable``, as unnested from dataset responses.  All datasets of
    the workspace are searched, not only the first.
    """
    ok = (
        datasets.where(F.col("isRefreshable") == F.lit(True))
        .select(F.col("workspace_id").alias("_w"), F.col("id").alias("resolvedDatasetId"))
        .distinct()
    )
    ok = own_shuffle(ok)
    cond = (targets["workspaceId"] == ok["_w"]) & (targets["datasetId"] == ok["resolvedDatasetId"])
    return targets.join(ok, cond, "left").drop("_w")


def with_target_flags(targets: DataFrame, workspace_pages: DataFrame, dataset_pages: DataFrame) -> DataFrame:
    """Adds ``workspace_known`` and ``refreshable`` to rows with a ``workspaceId`` and a ``datasetId``.

    A workspace is known when a workspace item of the latest snapshot has its
    id; a dataset is refreshable there when an item with its id and
    ``isRefreshable`` true sits in a usable response asked for that workspace.
    Matching is exact text.
    """
    ws = workspace_items(workspace_pages, dedup=False).select(F.col("id").alias("workspaceId"))
    resolved = resolve_refreshable(resolve_workspaces(targets, ws), dataset_items(dataset_pages, dedup=False))
    return resolved.select(
        *targets.columns,
        F.col("resolvedWorkspaceId").isNotNull().alias("workspace_known"),
        F.col("resolvedDatasetId").isNotNull().alias("refreshable"),
    )


def resolve_targets(refresh_targets: DataFrame, workspace_pages: DataFrame, dataset_pages: DataFrame) -> DataFrame:
    """Distinct targets with the flags of :func:`with_target_flags`."""
    return with_target_flags(_targets(refresh_targets), workspace_pages, dataset_pages)


def unresolved_reason() -> Column:
    """Why a flagged target cannot be refreshed; NULL when it can."""
    return F.when(~F.col("workspace_known"), F.lit("unknown_workspace")).when(
        ~F.col("refreshable"), F.lit("dataset_not_refreshable_in_workspace")
    )


def refresh_body(table: str | Column) -> Column:
    """NULL for a whole-dataset refresh, else a full refresh of one table."""
    t = F.col(table) if isinstance(table, str) else table
    body = F.to_json(F.struct(F.lit("Full").alias("type"), F.array(F.struct(t.alias("table"))).alias("objects")))
    return F.when(t.isNotNull(), body)


def refresh_requests(resolved: DataFrame) -> DataFrame:
    ok = resolved.where(F.col("workspace_known") & F.col("refreshable"))
    return ok.select(
        "workspaceId", "datasetId", "tableName",
        F.lit("POST").alias("method"),
        endpoint_url("groups/{w}/datasets/{d}/refreshes", w="workspaceId", d="datasetId").alias("url"),
        refresh_body("tableName").alias("body"),
    )


def unresolved_targets(resolved: DataFrame) -> DataFrame:
    reasons = resolved.select("workspaceId", "datasetId", "tableName", unresolved_reason().alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def trigger_status(trigger_responses: DataFrame) -> DataFrame:
    """Accepted only for status 202 (200 counts as a failure), with a message."""
    rows = trigger_responses.select("seq", "workspace_id", "dataset_id", "run_id", "status_code").dropDuplicates(["seq"])
    accepted = F.col("status_code") == 202
    message = F.when(
        accepted, F.concat(F.lit("Dataset "), F.col("dataset_id"), F.lit(" refresh has been triggered successfully."))
    ).otherwise(F.concat(F.lit("Failed to trigger dataset "), F.col("dataset_id"), F.lit(" refresh.")))
    return rows.select(
        "seq",
        F.col("workspace_id").alias("workspaceId"),
        F.col("dataset_id").alias("datasetId"),
        F.col("run_id").alias("runId"),
        "status_code",
        accepted.alias("accepted"),
        message.alias("message"),
    )


def trigger_failures(trigger_responses: DataFrame) -> DataFrame:
    """Refresh triggers that were not accepted, counted by HTTP status and error code.

    Each landed answer counts once (by ``seq``).  ``errorCode`` is the body's
    ``error.code``, NULL when the body has none or cannot be read (a 200
    answer, which carries the new refresh's id, is not an acceptance either).
    """
    rows = trigger_responses.where(F.col("status_code") != 202).select("seq", "dataset_id", "status_code", "body")
    parsed = parse_once(rows, _ERROR_CODE, name="_p")
    code = F.when(F.col("_p._corrupt_record").isNull(), F.col("_p.error.code"))
    return parsed.select("seq", "dataset_id", "status_code", code.alias("errorCode")).groupBy("status_code", "errorCode").agg(
        F.countDistinct("seq").alias("answers"), F.countDistinct("dataset_id").alias("datasets")
    )


# Polls and outcomes

POLL_ITEM = schemas.REFRESH_ITEM
TERMINAL = ("Completed", "Failed")


def poll_first_items(refresh_polls: DataFrame) -> DataFrame:
    """Polls with a 2xx JSON-object body: keys and the first item of ``value``."""
    parsed = usable_payloads(
        refresh_polls.select("workspace_id", "dataset_id", "run_id", "observed_at", "seq", "status_code", "body"),
        POLL_ITEM, ("workspace_id", "dataset_id", "run_id", "observed_at", "seq"), dedup=False,
    )
    return parsed.select("workspace_id", "dataset_id", "run_id", "observed_at", "seq", F.get("value", 0).alias("item"))


def terminal_polls(refresh_polls: DataFrame) -> DataFrame:
    polls = poll_first_items(refresh_polls).where(F.col("run_id").isNotNull())
    return polls.where(F.col("item.status").isin(*TERMINAL))


def completion_record() -> Column:
    """The fields kept from a terminal poll; the error text is read before aggregating,
    so only that short string (not the attempt list) is shuffled."""
    return F.struct(
        "observed_at", "seq", "workspace_id",
        F.col("item.status").alias("status"),
        F.col("item.startTime").alias("startTime"),
        F.col("item.endTime").alias("endTime"),
        embedded_error_text("item.refreshAttempts").alias("errorText"),
    )


def completions(refresh_polls: DataFrame) -> DataFrame:
    """Batch form of the completion stream: first terminal poll per run.

    Carries the terminal poll's workspace_id and cleaned error text for outcomes.
    """
    first = terminal_polls(refresh_polls).groupBy("dataset_id", "run_id").agg(F.min(completion_record()).alias("c"))
    return first.select(
        F.col("dataset_id").alias("datasetId"),
        F.col("run_id").alias("runId"),
        F.col("c.observed_at").alias("observedAt"),
        "c.status", "c.startTime", "c.endTime",
        F.col("c.workspace_id").alias("workspaceId"),
        "c.errorText",
    )


COMPLETION_COLUMNS = ["datasetId", "runId", "observedAt", "status", "startTime", "endTime"]

_ERROR_BODY = T.StructType([T.StructField("error", T.StructType([T.StructField("message", T.StringType())]))])
_ERROR_CODE = T.StructType([T.StructField("error", T.StructType([T.StructField("code", T.StringType())]))])


def refresh_outcome(trigger_responses: DataFrame, completed: DataFrame) -> DataFrame:
    """One outcome per triggered run; rejected triggers fail at trigger time."""
    trig = trigger_responses.select(
        "workspace_id", "dataset_id", "run_id", "triggered_at", "seq", "status_code", "body"
    )
    parsed = parse_once(trig, _ERROR_BODY, name="_p")
    err_msg = F.when(F.col("_p._corrupt_record").isNull(), F.col("_p.error.message"))
    narrow = parsed.select(
        "workspace_id", "dataset_id", "run_id", "seq", "status_code", "triggered_at", err_msg.alias("trigger_error")
    )
    one = narrow.groupBy("workspace_id", "dataset_id", "run_id").agg(
        F.max(F.struct("seq", "status_code", "triggered_at", "trigger_error")).alias("t")
    )
    trig_rows = one.select(
        F.col("workspace_id").alias("workspaceId"),
        F.col("dataset_id").alias("datasetId"),
        F.col("run_id").alias("runId"),
        (F.col("t.status_code") == 202).alias("accepted"),
        F.col("t.triggered_at").alias("triggered_at"),
        F.col("t.trigger_error").alias("trigger_error"),
    )
    comp = completed.select(
        "datasetId", "runId",
        F.col("status").alias("c_status"),
        parse_instant("startTime").alias("c_start"),
        parse_instant("endTime").alias("c_end"),
        F.when(F.col("status") == "Completed", F.lit("")).otherwise(F.col("errorText")).alias("c_error"),
    )
    j = trig_rows.join(comp, ["datasetId", "runId"], "left")
    acc = F.col("accepted")
    return j.select(
        "workspaceId", "datasetId", "runId",
        F.when(acc, F.col("c_start")).otherwise(F.col("triggered_at")).alias("start_time"),
        F.when(acc, F.col("c_end")).otherwise(F.col("triggered_at")).alias("end_time"),
        F.when(acc, F.col("c_status")).otherwise(F.lit("Failed")).alias("status"),
        F.when(acc, F.col("c_error")).otherwise(F.col("trigger_error")).alias("error"),
    )


def run_status(refresh_polls: DataFrame) -> DataFrame:
    """Current status of every watched run, finished or not.

    Re-landed polls need no de-duplication here: ``polls`` counts distinct
    ``seq`` and the latest status is a ``max``, which repeats cannot change.
    So the raw poll bodies are never shuffled; only parsed, narrow rows are.
    """
    polls = refresh_polls.where(F.col("run_id").isNotNull()).select(
        "workspace_id", "dataset_id", "run_id", "observed_at", "seq", "status_code", "body"
    )
    counts = polls.groupBy("dataset_id", "run_id").agg(F.countDistinct("seq").alias("polls"))
    informative = poll_first_items(polls).where(F.col("item.status").isNotNull())
    latest = informative.groupBy("dataset_id", "run_id").agg(
        F.max(F.struct("observed_at", "seq", F.col("item.status").alias("status"))).alias("l")
    )
    return counts.join(latest, ["dataset_id", "run_id"], "left").select(
        F.col("dataset_id").alias("datasetId"),
        F.col("run_id").alias("runId"),
        "polls",
        F.col("l.status").alias("latest_status"),
        F.col("l.observed_at").alias("latest_observed_at"),
    )


# Per-dataset fan-out and properties

def dataset_fetch_requests(dataset_list: DataFrame) -> DataFrame:
    """Two GET requests per distinct (workspaceId, datasetId): schedule and latest refresh.

    Pairs with a NULL or empty id are left out, as their URL would not name a
    resource.
    """
    pairs = (
        dataset_list.select("workspaceId", "datasetId")
        .where(
            F.col("workspaceId").isNotNull() & (F.col("workspaceId") != "")
            & F.col("datasetId").isNotNull() & (F.col("datasetId") != "")
        )
        .distinct()
    )
    kinds = F.explode(F.array(
        F.struct(F.lit("schedule").alias("kind"), F.lit("/refreshSchedule").alias("suffix")),
        F.struct(F.lit("latest_refresh").alias("kind"), F.lit("/refreshes?$top=1").alias("suffix")),
    )).alias("k")
    return pairs.select("workspaceId", "datasetId", kinds).select(
        "workspaceId", "datasetId", F.col("k.kind").alias("kind"), F.lit("GET").alias("method"),
        F.concat(endpoint_url("groups/{w}/datasets/{d}", w="workspaceId", d="datasetId"), F.col("k.suffix")).alias("url"),
    )


def dataset_refresh_properties(dataset_list: DataFrame, schedule_bodies: DataFrame, refresh_history: DataFrame) -> DataFrame:
    """Every listed dataset with its refresh schedule and newest refresh.

    All three inputs are keyed by dataset id, so the two left joins share one
    partitioning of the keys.
    """
    datasets = (
        dataset_list.where(F.col("datasetId").isNotNull())
        .groupBy("datasetId")
        .agg(F.max("workspaceId").alias("workspaceId"))
    )
    newest = latest_refresh(refresh_history).withColumnRenamed("dataset_id", "datasetId")
    return (
        datasets.join(refresh_schedule(schedule_bodies), "datasetId", "left")
        .join(newest, "datasetId", "left")
        .select("datasetId", "workspaceId", "days", "times", "startTime", "endTime", "refreshType", "status")
    )


# Entry points

def dataset_fetch_requests_job(spark: SparkSession, root: str) -> DataFrame:
    from inventa.plans.inventory import dataset_list

    return dataset_fetch_requests(dataset_list(read_table(spark, root, "dataset_pages")))


def dataset_refresh_properties_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the latest dataset list as a table, then reads it back to drive the properties."""
    from inventa.plans.inventory import dataset_list
    from inventa.plans.tables import create_database, table_overwrite

    db = create_database(spark)
    table_overwrite(dataset_list(read_table(spark, root, "dataset_pages")), f"{db}.dataset_list")
    return dataset_refresh_properties(
        spark.table(f"{db}.dataset_list"),
        read_table(spark, root, "schedule_bodies"),
        read_table(spark, root, "refresh_history"),
    )


def refresh_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_schedule(read_table(spark, root, "schedule_bodies"))


def latest_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_refresh(read_table(spark, root, "refresh_history"))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return resolve_targets(
        read_table(spark, root, "refresh_targets"),
        read_table(spark, root, "workspace_pages"),
        read_table(spark, root, "dataset_pages"),
    )


def refresh_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_requests(_resolved(spark, root))


def unresolved_refresh_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return unresolved_targets(_resolved(spark, root))


def refresh_trigger_status_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_status(read_table(spark, root, "trigger_responses"))


def refresh_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    done = completions(read_table(spark, root, "refresh_polls"))
    return refresh_outcome(read_table(spark, root, "trigger_responses"), done)


def refresh_trigger_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_failures(read_table(spark, root, "trigger_responses"))


def refresh_run_status_job(spark: SparkSession, root: str) -> DataFrame:
    return run_status(read_table(spark, root, "refresh_polls"))


def refresh_completion_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return completions(read_table(spark, root, "refresh_polls")).select(*COMPLETION_COLUMNS)


# Reference SQL (DuckDB).

_SCHED = f"""SELECT dataset_id, arg_max_null(j, seq) AS j FROM ({_q.usable('schedule_bodies', dedup=False)}) u GROUP BY dataset_id"""


def _join_sql(field: str, sep: str) -> str:
    arr = f"j->'{field}'"
    return (
        f"CASE WHEN json_type({arr}) = 'ARRAY' THEN coalesce(array_to_string(list_filter("
        f"from_json({arr}, '[\"VARCHAR\"]'), lambda x: x IS NOT NULL), '{sep}'), '') END"
    )


REFRESH_SCHEDULE_SQL = f"""SELECT dataset_id AS "datasetId", {_join_sql('days', ', ')} AS days,
  {_join_sql('times', '; ')} AS times FROM ({_SCHED}) s"""

_HIST = _q.items(_q.usable("refresh_history", dedup=False), "workspace_id, dataset_id, seq", _q.REFRESH_FIELDS)

LATEST_REFRESH_SQL = f"""SELECT dataset_id, "endTime", "refreshType", "startTime", status FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY {_q.instant('"startTime"')} DESC NULLS LAST, seq DESC, pos ASC) rn
  FROM ({_HIST}) h) x WHERE rn = 1"""

_WS_IDS = f"""SELECT DISTINCT id FROM ({_q.snapshot_items('workspace_pages', _q.WORKSPACE_FIELDS, 'seq', dedup=False)}) w WHERE id IS NOT NULL"""
_PAIRS = f"""SELECT DISTINCT workspace_id, id FROM ({_q.snapshot_items('dataset_pages', _q.DATASET_FIELDS, 'workspace_id, seq', dedup=False)}) d
  WHERE "isRefreshable" = true"""
_RESOLVED = f"""SELECT t.*, t.workspace_id IN (SELECT id FROM ({_WS_IDS}) a) AS ws_ok,
  EXISTS (SELECT 1 FROM ({_PAIRS}) p WHERE p.workspace_id = t.workspace_id AND p.id = t.dataset_id) AS ds_ok
  FROM (SELECT DISTINCT workspace_id, dataset_id, table_name FROM refresh_targets) t"""

REFRESH_REQUESTS_SQL = f"""SELECT workspace_id AS "workspaceId", dataset_id AS "datasetId", table_name AS "tableName",
  'POST' AS method, 'groups/' || workspace_id || '/datasets/' || dataset_id || '/refreshes' AS url,
  CASE WHEN table_name IS NOT NULL THEN json_object('type', 'Full', 'objects', json_array(json_object('table', table_name)))::VARCHAR END AS body
  FROM ({_RESOLVED}) r WHERE ws_ok AND ds_ok"""

UNRESOLVED_REFRESH_TARGETS_SQL = f"""SELECT workspace_id AS "workspaceId", dataset_id AS "datasetId", table_name AS "tableName",
  CASE WHEN NOT ws_ok THEN 'unknown_workspace' ELSE 'dataset_not_refreshable_in_workspace' END AS reason
  FROM ({_RESOLVED}) r WHERE NOT (ws_ok AND ds_ok)"""

REFRESH_TRIGGER_STATUS_SQL = """SELECT seq, workspace_id AS "workspaceId", dataset_id AS "datasetId", run_id AS "runId", status_code,
  status_code = 202 AS accepted,
  CASE WHEN status_code = 202 THEN 'Dataset ' || dataset_id || ' refresh has been triggered successfully.'
       ELSE 'Failed to trigger dataset ' || dataset_id || ' refresh.' END AS message
  FROM (SELECT DISTINCT ON (seq) * FROM trigger_responses) t"""

_DS_LIST = f"""SELECT "createdDate", id AS "datasetId", "webUrl", {_q.url_piece('"webUrl"')} AS "workspaceId"
  FROM ({_q.snapshot_items('dataset_pages', _q.DATASET_FIELDS, 'workspace_id, seq')}) i WHERE "webUrl" IS NOT NULL"""

DATASET_FETCH_REQUESTS_SQL = f"""SELECT "workspaceId", "datasetId", kind, 'GET' AS method,
  'groups/' || "workspaceId" || '/datasets/' || "datasetId" || suffix AS url
  FROM (SELECT DISTINCT "workspaceId", "datasetId" FROM ({_DS_LIST}) l
        WHERE "workspaceId" <> '' AND "datasetId" <> '') p,
       (VALUES ('schedule', '/refreshSchedule'), ('latest_refresh', '/refreshes?$top=1')) k(kind, suffix)"""

DATASET_REFRESH_PROPERTIES_SQL = f"""SELECT d."datasetId", d."workspaceId", s.days, s.times,
  r."startTime", r."endTime", r."refreshType", r.status
  FROM (SELECT "datasetId", max("workspaceId") AS "workspaceId" FROM ({_DS_LIST}) l WHERE "datasetId" IS NOT NULL GROUP BY 1) d
  LEFT JOIN ({REFRESH_SCHEDULE_SQL}) s ON s."datasetId" = d."datasetId"
  LEFT JOIN ({LATEST_REFRESH_SQL}) r ON r.dataset_id = d."datasetId"
"""

_POLLS = f"""SELECT *, (j->'value')->0 AS it FROM ({_q.usable('refresh_polls', dedup=False, error_key_allowed=True)}) p"""

REFRESH_COMPLETION_SQL = f"""SELECT dataset_id AS "datasetId", run_id AS "runId", observed_at AS "observedAt",
  it->>'status' AS status, it->>'startTime' AS "startTime", it->>'endTime' AS "endTime" FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, run_id ORDER BY observed_at, seq) rn FROM ({_POLLS}) p
  WHERE run_id IS NOT NULL AND it->>'status' IN ('Completed', 'Failed')) x WHERE rn = 1"""

REFRESH_RUN_STATUS_SQL = f"""WITH p AS (SELECT DISTINCT ON (seq) * FROM refresh_polls WHERE run_id IS NOT NULL),
  c AS (SELECT dataset_id, run_id, count(*) AS polls FROM p GROUP BY ALL),
  i AS (SELECT dataset_id, run_id, observed_at, seq, (j->'value')->0->>'status' AS status
        FROM ({_q.usable('p', dedup=False, error_key_allowed=True)}) u),
  l AS (SELECT dataset_id, run_id, arg_max(status, (observed_at, seq)) AS latest_status, max(observed_at) AS latest_observed_at
        FROM i WHERE status IS NOT NULL GROUP BY ALL)
  SELECT c.dataset_id AS "datasetId", c.run_id AS "runId", polls, latest_status, latest_observed_at
  FROM c LEFT JOIN l USING (dataset_id, run_id)"""

_TRIGGERS = """SELECT workspace_id, dataset_id, run_id,
  arg_max(struct_pack(status_code := status_code, triggered_at := triggered_at, body := body), seq) AS x
  FROM trigger_responses GROUP BY ALL"""

_FIRST_TERMINAL = f"""SELECT dataset_id, run_id, it FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, run_id ORDER BY observed_at, seq) AS rn FROM ({_POLLS}) p
  WHERE run_id IS NOT NULL AND it->>'status' IN ('Completed', 'Failed')) x WHERE rn = 1"""

_ATTEMPT_ERROR = """replace(CASE WHEN json_valid(c.it->'refreshAttempts'->0->>'serviceExceptionJson')
  THEN json_extract_string(c.it->'refreshAttempts'->0->>'serviceExceptionJson', '$.errorDescription') END, '''', '')"""

REFRESH_OUTCOME_SQL = f"""SELECT t.workspace_id AS "workspaceId", t.dataset_id AS "datasetId", t.run_id AS "runId",
  CASE WHEN t.x.status_code = 202 THEN {_q.instant("c.it->>'startTime'")} ELSE t.x.triggered_at END AS start_time,
  CASE WHEN t.x.status_code = 202 THEN {_q.instant("c.it->>'endTime'")} ELSE t.x.triggered_at END AS end_time,
  CASE WHEN t.x.status_code = 202 THEN c.it->>'status' ELSE 'Failed' END AS status,
  CASE WHEN t.x.status_code = 202 THEN (CASE WHEN c.it->>'status' = 'Completed' THEN '' WHEN c.it IS NOT NULL THEN {_ATTEMPT_ERROR} END)
       ELSE (CASE WHEN json_valid(t.x.body) THEN json_extract_string(t.x.body, '$.error.message') END) END AS error
  FROM ({_TRIGGERS}) t LEFT JOIN ({_FIRST_TERMINAL}) c ON c.dataset_id = t.dataset_id AND c.run_id = t.run_id"""

REFRESH_TRIGGER_FAILURES_SQL = """SELECT status_code, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error.code') END AS "errorCode",
  count(DISTINCT seq) AS answers, count(DISTINCT dataset_id) AS datasets
  FROM trigger_responses WHERE status_code <> 202 GROUP BY ALL"""
