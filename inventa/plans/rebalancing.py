"""New refresh times that spread each capacity's load evenly over the week.

Every refresh time of a dataset may move to another full or half hour; its days stay.  The times of
one capacity take turns: each goes where the load of its half hours costs least, given all others.  The cost
grows faster than the load, so high half hours are avoided, and a time never moves to where it would make a new peak.

A capacity with very many runs is cut into random shares that are levelled side by side.  Shares of a
thousand datasets look alike, so levelling each levels the whole.  Where the parts together would still
exceed the old peak, the old times stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import shared_dir
from inventa.plans.adherence import TIME_ZONES, WEEKDAYS
from inventa.plans.capacity import workspace_capacities
from inventa.plans.history import duration_stats
from inventa.plans.refresh import distinct_refreshes, latest_schedules
from inventa.sources.landed import read_table, resolve_snapshot, snapshot_literal

#: Half hours in a week; minutes at which a refresh may newly start.
SLOTS = 7 * 48
STARTS = np.arange(0, 1440, 30)
#: Runs that one task levels together, about; seconds of a refresh of unknown duration.
SHARE = 20_000
UNKNOWN_SECONDS = 300.0


def level(weights: list[float], shifts: list[int], days: list[np.ndarray], times: list[list[int]], turns: int = 30) -> list[list[int]]:
    """New start minutes for every dataset, in the order of its old ``times``.

    ``days`` are numbers from 0; ``shifts`` are the minutes by which local time is ahead of UTC.
    """
    slots = lambda k, minutes: (days[k][:, None] * 1440 + np.atleast_1d(minutes) - shifts[k]) // 30 % SLOTS
    load, new = np.zeros(SLOTS), [list(t) for t in times]
    for k, starts in enumerate(times):
        np.add.at(load, slots(k, starts), weights[k])
    mean, peak = load.mean(), load.max()
    # heavy datasets first, as the light ones fill what they leave
    powers = [2, 12, 40]
    order = sorted((-weights[k] * len(days[k]), k, i) for k, starts in enumerate(times) for i in range(len(starts)))
    for _ in range(turns):
        moved = 0
        for _, k, i in order:
            w, now = weights[k], new[k][i]
            others = set(new[k]) - {now}
            free = [m for m in {*STARTS.tolist(), times[k][i]} - others - {now}]
            options = np.array([now, *sorted(free)])
            at = slots(k, options)
            load[at[:, 0]] -= w
            there = load[at]
            cost = (((there + w) / mean) ** powers[0] - (there / mean) ** powers[0]).sum(0)
            cost[1:][(there[:, 1:] + w).max(0) > peak] = np.inf
            best = int(cost.argmin())
            if cost[best] >= cost[0] * (1 - 1e-9):
                best = 0
            load[at[:, best]] += w
            new[k][i], moved = int(options[best]), moved + (best > 0)
        peak = min(peak, load.max())
        if moved <= len(order) // 100:  # settled: go on with a cost that minds the fullest half hours more
            powers = powers[1:]
            if not powers:
                break
    return new


def _level_share(share: pd.DataFrame) -> pd.DataFrame:
    share = share.sort_values("datasetId")
    old = [list(t) for t in share["times"]]
    new = level(share["weight"].tolist(), share["shift"].tolist(), [np.array(d) for d in share["days"]], old)
    columns = ["datasetId", "capacityId", "weight", "shift", "days"]
    out = share[columns].assign(old=old, new=new).explode(["old", "new"])
    return out.astype({"old": "int32", "new": "int32"})


def weekly_runs(schedules: DataFrame, at_micros: int | None, time_zones=TIME_ZONES) -> DataFrame:
    """Adds to schedules their ``days`` as numbers, ``times`` as minutes, both distinct, and the ``shift`` of their zone.

    Local time is as far ahead of UTC as at ``at_micros``.  A schedule without a known zone runs in UTC.  What is
    no weekday or no HH:MM is left out, and so are schedules that then never run.
    """
    zones = F.create_map(*[F.lit(x) for pair in time_zones.items() for x in pair])
    at = snapshot_literal(at_micros)
    local = F.from_utc_timestamp(at, F.coalesce(zones[F.coalesce("localTimeZoneId", F.lit("UTC"))], F.lit("UTC")))
    number = lambda d: F.array_position(F.array(*map(F.lit, WEEKDAYS)), d).cast("int") - 1
    readable = F.filter("times", lambda t: t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"))
    minute = lambda t: F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")
    return schedules.withColumns({
        "shift": F.coalesce(((F.unix_micros(local) - F.unix_micros(at)) / 60_000_000).cast("int"), F.lit(0)),
        "days": F.array_distinct(F.filter(F.transform("days", number), lambda d: d >= 0)),
        "times": F.array_distinct(F.transform(readable, minute)),
    }).where((F.size("days") > 0) & (F.size("times") > 0))


def _peaks(moves: DataFrame, minute: str) -> DataFrame:
    """``capacityId`` and the load of its fullest half hour when refreshes start at ``minute``."""
    runs = moves.select("capacityId", "weight", "shift", F.col(minute).alias("m"), F.explode("days").alias("d"))
    slot = F.pmod(F.floor((F.col("d") * 1440 + F.col("m") - F.col("shift")) / 30), F.lit(SLOTS))
    return runs.groupBy("capacityId", slot.alias("slot")).agg(F.sum("weight").alias("load")).groupBy("capacityId").agg(F.max("load").alias(minute))


def schedule_rebalancing(schedule_bodies: DataFrame, refresh_history: DataFrame, workspace_pages: DataFrame, share: int = SHARE) -> DataFrame:
    """``datasetId, capacityId, old_time, new_time``: one row per refresh time of an enabled schedule, in local time.

    A run weighs the dataset's mean refresh duration.  Datasets without a known capacity are levelled together.
    """
    shared_dir(schedule_bodies.sparkSession)
    schedules = latest_schedules(schedule_bodies, "workspace_id").where(F.coalesce("enabled", F.lit(True)) & F.col("dataset_id").isNotNull())
    runs = weekly_runs(schedules, resolve_snapshot(workspace_pages))
    seconds = duration_stats(distinct_refreshes(refresh_history)).select(F.col("datasetId").alias("dataset_id"), "mean_seconds")
    runs = runs.join(workspace_capacities(workspace_pages), "workspace_id", "left").join(seconds, "dataset_id", "left")
    runs = runs.select(
        F.col("dataset_id").alias("datasetId"), "capacityId", "days", "times", "shift", F.coalesce("mean_seconds", F.lit(UNKNOWN_SECONDS)).alias("weight")
    ).checkpoint()

    sizes = runs.groupBy(F.col("capacityId").alias("c")).agg(F.ceil(F.sum(F.size("days") * F.size("times")) / share).alias("shares"))
    parted = runs.join(sizes, F.col("capacityId").eqNullSafe(F.col("c"))).drop("c")
    parted = parted.withColumn("part", F.pmod(F.xxhash64("datasetId"), "shares")).drop("shares")
    moves = parted.groupBy("capacityId", "part").applyInPandas(
        _level_share, "datasetId string, capacityId string, weight double, shift int, days array<int>, old int, new int"
    ).checkpoint()

    before, after = _peaks(moves, "old"), _peaks(moves, "new").withColumnRenamed("capacityId", "c")
    worse = before.join(after, F.col("capacityId").eqNullSafe(F.col("c"))).where(F.col("new") > F.col("old") * (1 + 1e-9)).select("c", F.lit(True).alias("worse"))
    clock = lambda m: F.format_string("%02d:%02d", F.floor(m / 60), m % 60)
    return moves.join(worse, F.col("capacityId").eqNullSafe(F.col("c")), "left").select(
        "datasetId", "capacityId", clock(F.col("old")).alias("old_time"), clock(F.when(F.col("worse"), F.col("old")).otherwise(F.col("new"))).alias("new_time")
    )


def schedule_rebalancing_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_rebalancing(*(read_table(spark, root, n) for n in ("schedule_bodies", "refresh_history", "workspace_pages")))
