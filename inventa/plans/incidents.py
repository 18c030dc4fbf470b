"""Datasets whose refresh is broken now, with what their owners need to know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.functions.text import embedded_error_text, parse_instant
from inventa.operators.relational import own_shuffle
from inventa.plans import sqltext as _q
from inventa.plans.history import _HJ
from inventa.plans.inventory import child_items, report_items
from inventa.plans.refresh import history_items
from inventa.sources.landed import read_table

OWNED_ITEM = T.StructType([T.StructField("id", T.StringType()), T.StructField("configuredBy", T.StringType())])


def broken_datasets(refresh_history: DataFrame) -> DataFrame:
    """``dataset_id, failures, failing_since, errorText`` of datasets whose last finished refresh failed.

    Failures count since the last completed refresh.  Both steps are aggregations that combine before the
    shuffle, so a dataset with very many refreshes is no burden.
    """
    fields = F.struct("seq", "pos", "status", parse_instant("startTime").alias("started"), embedded_error_text("refreshAttempts").alias("errorText"))
    once = history_items(refresh_history).groupBy("dataset_id", "requestId").agg(F.max(fields).alias("r"))
    finished = once.select("dataset_id", "r.*").where("status in ('Completed', 'Failed') and started is not null")
    place = F.struct("started", "seq", (-F.col("pos")).alias("up"))
    finished = finished.select("dataset_id", "status", "errorText", place.alias("place"))
    completed = own_shuffle(finished.where("status = 'Completed'").groupBy("dataset_id").agg(F.max("place").alias("good")))
    since = finished.where("status = 'Failed'").join(completed, "dataset_id", "left").where("good is null or place > good")
    return since.groupBy("dataset_id").agg(
        F.count("*").alias("failures"), F.min("place")["started"].alias("failing_since"), F.max(F.struct("place", "errorText"))["errorText"].alias("errorText")
    )


def refresh_incident_report(refresh_history: DataFrame, dataset_pages: DataFrame, report_pages: DataFrame) -> DataFrame:
    """One row per broken dataset, with its owner and the number of reports on it, both as last listed."""
    owners = child_items(dataset_pages, OWNED_ITEM).where("id is not null").groupBy("id").agg(F.max(F.struct("seq", "pos", "configuredBy"))["configuredBy"].alias("owner"))
    reports = report_items(report_pages).where("datasetId is not null").groupBy("datasetId").agg(F.countDistinct("id").alias("reports"))
    broken = broken_datasets(refresh_history).withColumnRenamed("dataset_id", "datasetId")
    found = broken.join(owners.withColumnRenamed("id", "datasetId"), "datasetId", "left").join(reports, "datasetId", "left")
    return found.select("datasetId", "owner", "failures", "failing_since", "errorText", F.coalesce("reports", F.lit(0).cast("long")).alias("reports"))


def refresh_incident_report_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_incident_report(*(read_table(spark, root, n) for n in ("refresh_history", "dataset_pages", "report_pages")))


_EXCEPTION = "(it->'refreshAttempts')->0->>'serviceExceptionJson'"
_OWNED = _q.items(_q.usable("dataset_pages", _q.latest("dataset_pages")), "seq", {"id": "text", "configuredBy": "text"})
_REPORTS = _q.items(_q.usable("report_pages", _q.latest("report_pages")), "seq", _q.REPORT_FIELDS)

REFRESH_INCIDENT_REPORT_SQL = f"""WITH once AS (SELECT * FROM ({_HJ}) h
  QUALIFY row_number() OVER (PARTITION BY dataset_id, it->>'requestId' ORDER BY seq DESC, pos DESC) = 1),
finished AS (SELECT dataset_id, it->>'status' AS status, {_q.instant("it->>'startTime'")} AS started, seq, pos,
  CASE WHEN json_valid({_EXCEPTION}) AND json_type(({_EXCEPTION})::JSON) = 'OBJECT'
    THEN replace((({_EXCEPTION})::JSON)->>'errorDescription', '''', '') END AS error
  FROM once WHERE it->>'status' IN ('Completed', 'Failed') AND {_q.instant("it->>'startTime'")} IS NOT NULL),
numbered AS (SELECT *, sum((status = 'Completed')::INT) OVER (PARTITION BY dataset_id ORDER BY started DESC, seq DESC, pos
  ROWS UNBOUNDED PRECEDING) AS later FROM finished),
broken AS (SELECT dataset_id, count(*) AS failures, min(started) AS since FROM numbered WHERE later = 0 GROUP BY 1),
errors AS (SELECT dataset_id, error FROM finished QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY started DESC, seq DESC, pos) = 1),
owners AS (SELECT id, "configuredBy" AS owner FROM ({_OWNED}) o WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1)
SELECT b.dataset_id AS "datasetId", owner, failures, since AS failing_since, error AS "errorText",
  (SELECT count(DISTINCT r.id) FROM ({_REPORTS}) r WHERE r."datasetId" = b.dataset_id) AS reports
FROM broken b JOIN errors e ON b.dataset_id = e.dataset_id LEFT JOIN owners o ON o.id = b.dataset_id"""
