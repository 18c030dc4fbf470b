"""How much refresh work each capacity carries, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.functions.text import parse_instant
from inventa.operators.envelope import envelope_unnest
from inventa.plans import sqltext as _q
from inventa.plans.refresh import distinct_refreshes
from inventa.sources.landed import at_snapshot, read_table

_HOUR = 3_600_000_000


def workspace_capacities(workspace_pages: DataFrame, snapshot=None) -> DataFrame:
    """workspace_id and capacityId (upper case, may be NULL) of each workspace's last listing in a snapshot."""
    pages = at_snapshot(workspace_pages.select("snapshot_at", "seq", "status_code", "body"), snapshot)
    items = envelope_unnest(pages, schemas.WORKSPACE_CAPACITY_ITEM, ("seq",), dedup=False).where(F.col("id").isNotNull())
    last = items.groupBy(F.col("id").alias("workspace_id")).agg(F.max(F.struct("seq", "pos", "capacityId")).alias("l"))
    return last.select("workspace_id", F.upper("l.capacityId").alias("capacityId"))


def capacity_refresh_load(refresh_history: DataFrame, workspace_pages: DataFrame) -> DataFrame:
    """Per capacity and UTC hour, how many refreshes run in it and for how long.

    Each refresh is cut at full hours, so the seconds of a capacity add up to the total
    duration of its refreshes.  Refreshes of workspaces without a known capacity form a
    group with a NULL ``capacityId``.  The pieces are summed per workspace and hour before
    the capacity is looked up, so a busy workspace joins with one row per hour.
    """
    start, end = F.unix_micros(parse_instant("startTime")), F.unix_micros(parse_instant("endTime"))
    runs = distinct_refreshes(refresh_history).select("workspace_id", start.alias("s"), end.alias("e")).where("e > s")
    hours = F.sequence(F.floor(F.col("s") / _HOUR), F.floor((F.col("e") - 1) / _HOUR))
    pieces = runs.select("workspace_id", "s", "e", F.explode(hours).alias("h"))
    inside = F.least(F.col("e"), (F.col("h") + 1) * _HOUR) - F.greatest(F.col("s"), F.col("h") * _HOUR)
    busy = pieces.groupBy("workspace_id", "h").agg(F.count("*").alias("n"), F.sum(inside).alias("micros"))
    load = busy.join(workspace_capacities(workspace_pages), "workspace_id", "left").groupBy("capacityId", "h").agg(
        F.sum("n").alias("refreshes"), (F.sum("micros") / F.lit(1e6)).alias("refresh_seconds")
    )
    return load.select("capacityId", F.timestamp_micros(F.col("h") * _HOUR).alias("hour_start"), "refreshes", "refresh_seconds")


def capacity_refresh_load_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_refresh_load(read_table(spark, root, "refresh_history"), read_table(spark, root, "workspace_pages"))


# Reference SQL (DuckDB).

_HISTORY = _q.items(_q.usable("refresh_history"), "workspace_id, dataset_id, seq", _q.REFRESH_FIELDS)
_LISTED = _q.items(_q.usable("workspace_pages", _q.latest("workspace_pages")), "seq", {"id": "text", "capacityId": "text"})

CAPACITY_REFRESH_LOAD_SQL = f"""WITH runs AS (
  SELECT workspace_id, {_q.instant('"startTime"')} AS s, {_q.instant('"endTime"')} AS e FROM ({_HISTORY}) h
  QUALIFY row_number() OVER (PARTITION BY dataset_id, "requestId" ORDER BY seq DESC, pos DESC) = 1),
caps AS (SELECT id, upper("capacityId") AS cap FROM ({_LISTED}) w
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM runs WHERE e > s)
SELECT cap AS "capacityId", h AS hour_start, count(*) AS refreshes,
  sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 1e6 AS refresh_seconds
FROM hours LEFT JOIN caps ON caps.id = workspace_id GROUP BY ALL"""
