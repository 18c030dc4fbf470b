"""Declared schemas of landed payloads and of the tables the jobs produce.

Payload schemas are narrow on purpose: only the fields a job reads are parsed,
so the JSON reader skips everything else and empty input still gives a typed
table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, **typed: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


WORKSPACE_ITEM = _struct("id", "name")
DATASET_ITEM = _struct("id", "name", "createdDate", "webUrl", isRefreshable=T.BooleanType())
REPORT_ITEM = _struct("id", "name", "webUrl", "datasetId", "reportType")
ATTEMPT_ITEM = _struct("attemptId", "startTime", "endTime", "type", "serviceExceptionJson")
REFRESH_ITEM = _struct(
    "requestId", "refreshType", "startTime", "endTime", "status", refreshAttempts=T.ArrayType(ATTEMPT_ITEM)
)
# The same item without its attempt list, for jobs that never read errors.
REFRESH_ITEM_BRIEF = _struct("requestId", "refreshType", "startTime", "endTime", "status")
ACCESS_ITEM = _struct("identifier", "emailAddress", "displayName", "principalType", "groupUserAccessRight")
CAPACITY_ITEM = _struct("id", "displayName", "sku", "state")
WORKSPACE_CAPACITY_ITEM = _struct("id", "capacityId", isOnDedicatedCapacity=T.BooleanType())
APP_ITEM = _struct("id", "name", "description", "publishedBy", "lastUpdate")
SCHEDULE_BODY = _struct(
    "localTimeZoneId",
    "notifyOption",
    days=T.ArrayType(S),
    times=T.ArrayType(S),
    enabled=T.BooleanType(),
)
SCHEDULE_RECORD = T.StructType([
    T.StructField("days", T.ArrayType(S)),
    T.StructField("times", T.ArrayType(S)),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("localTimeZoneId", S),
    T.StructField("notifyOption", S),
])
CREATION_ANSWER = _struct("id", "name")

# Output column orders of the three inventory tables; every column is a string.
WORKSPACE_LIST_COLUMNS = ["workspaceId", "workspaceName"]
DATASET_LIST_COLUMNS = ["createdDate", "datasetId", "datasetName", "webUrl", "workspaceId"]
REPORT_LIST_COLUMNS = ["reportId", "reportName", "webUrl", "datasetId", "workspaceId"]


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, S) for c in columns])


# Landed tables read as streams need their schema declared up front.
REFRESH_POLLS = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("dataset_id", S),
    T.StructField("run_id", S),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", S),
])
REFRESH_HISTORY = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("dataset_id", S),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", S),
])
TRIGGER_RESPONSES = T.StructType([
    T.StructField("workspace_id", S),
    T.StructField("dataset_id", S),
    T.StructField("run_id", S),
    T.StructField("triggered_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
])
DATASET_PAGES = T.StructType([
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("workspace_id", S),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", S),
])
