"""Whether datasets refreshed in the slots of their schedule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.functions.text import iso_weekday, parse_instant
from inventa.plans.refresh import distinct_refreshes, latest_schedules
from inventa.sources.landed import read_table

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Windows time zone names, as schedules use them, and a tz database zone with the same rules.
TIME_ZONES = {
    "UTC": "UTC",
    "GMT Standard Time": "Europe/London",
    "Greenwich Standard Time": "Atlantic/Reykjavik",
    "W. Europe Standard Time": "Europe/Berlin",
    "Central Europe Standard Time": "Europe/Budapest",
    "Central European Standard Time": "Europe/Warsaw",
    "Romance Standard Time": "Europe/Paris",
    "E. Europe Standard Time": "Europe/Chisinau",
    "FLE Standard Time": "Europe/Kiev",
    "GTB Standard Time": "Europe/Bucharest",
    "Turkey Standard Time": "Europe/Istanbul",
    "Russian Standard Time": "Europe/Moscow",
    "Israel Standard Time": "Asia/Jerusalem",
    "Egypt Standard Time": "Africa/Cairo",
    "South Africa Standard Time": "Africa/Johannesburg",
    "Arab Standard Time": "Asia/Riyadh",
    "Arabian Standard Time": "Asia/Dubai",
    "Pakistan Standard Time": "Asia/Karachi",
    "India Standard Time": "Asia/Kolkata",
    "SE Asia Standard Time": "Asia/Bangkok",
    "China Standard Time": "Asia/Shanghai",
    "Singapore Standard Time": "Asia/Singapore",
    "Taipei Standard Time": "Asia/Taipei",
    "Korea Standard Time": "Asia/Seoul",
    "Tokyo Standard Time": "Asia/Tokyo",
    "AUS Eastern Standard Time": "Australia/Sydney",
    "E. Australia Standard Time": "Australia/Brisbane",
    "W. Australia Standard Time": "Australia/Perth",
    "New Zealand Standard Time": "Pacific/Auckland",
    "E. South America Standard Time": "America/Sao_Paulo",
    "Argentina Standard Time": "America/Buenos_Aires",
    "Atlantic Standard Time": "America/Halifax",
    "Eastern Standard Time": "America/New_York",
    "Central Standard Time": "America/Chicago",
    "Mountain Standard Time": "America/Denver",
    "US Mountain Standard Time": "America/Phoenix",
    "Pacific Standard Time": "America/Los_Angeles",
    "Alaskan Standard Time": "America/Anchorage",
    "Hawaiian Standard Time": "Pacific/Honolulu",
}

_DAY = 1440


def schedule_adherence(
    schedule_bodies: DataFrame, refresh_history: DataFrame, tolerance_minutes: int = 60, time_zones: Mapping[str, str] = TIME_ZONES
) -> DataFrame:
    """For each slot of an enabled schedule, how often it came round and how often a refresh started in it.

    Slots are wall-clock times in the schedule's own time zone (UTC when it names none).  A
    refresh of type ``Scheduled`` fits an occurrence when it starts less than
    ``tolerance_minutes`` (at most a day) after it, also past midnight.  ``expected_runs``
    counts the occurrences that the dataset's observed refreshes cover: from
    ``tolerance_minutes`` before the first start to the last one.  ``adherence`` is the
    fraction of them with a fitting refresh, NULL when there is none to expect.  For a time
    zone missing in ``time_zones``, or a slot time that is not HH:MM, all three are NULL.

    Refreshes are reduced to distinct minutes before they meet the schedules, so a
    dataset's part is bounded by the time observed, however often it refreshed.
    """
    zones = F.create_map(*[F.lit(x) for pair in time_zones.items() for x in pair])
    schedules = latest_schedules(schedule_bodies).where(F.coalesce("enabled", F.lit(True)))
    schedules = schedules.withColumn("zone", zones[F.coalesce("localTimeZoneId", F.lit("UTC"))])

    slots = schedules.select("dataset_id", "zone", "times", F.explode("days").alias("slot_day"))
    slots = slots.select("dataset_id", "zone", "slot_day", F.explode("times").alias("slot_time")).dropna(subset=["slot_day", "slot_time"])
    clock = F.split("slot_time", ":")
    readable = F.col("slot_time").rlike("^([01]?[0-9]|2[0-3]):[0-5][0-9]$") & F.col("zone").isNotNull()
    slots = slots.distinct().withColumn("slot_minute", F.when(readable, clock[0].cast("int") * 60 + clock[1].cast("int")))

    started = parse_instant("startTime")
    minutes = distinct_refreshes(refresh_history).select("dataset_id", "refreshType", F.date_trunc("minute", started).alias("at"))
    minutes = minutes.where(F.col("at").isNotNull()).groupBy("dataset_id", "at").agg(
        F.max(F.coalesce(F.col("refreshType") == "Scheduled", F.lit(False))).alias("scheduled")
    )
    local = F.floor(F.unix_micros(F.from_utc_timestamp("at", F.col("zone"))) / 60_000_000)
    starts = minutes.join(schedules.select("dataset_id", "zone"), "dataset_id").select("dataset_id", "scheduled", local.alias("m"))
    span = starts.groupBy("dataset_id").agg(F.min("m").alias("first"), F.max("m").alias("last"))

    weekday = lambda day: F.get(F.array(*map(F.lit, WEEKDAYS)), iso_weekday(F.date_from_unix_date(day.cast("int"))))
    day = F.floor(F.col("m") / _DAY)
    near = starts.where("scheduled").select("dataset_id", "m", F.explode(F.array(day, day - 1)).alias("d"))
    near = near.withColumn("slot_day", weekday(F.col("d")))
    late = F.col("m") - F.col("d") * _DAY - F.col("slot_minute")
    fits = slots.join(near, ["dataset_id", "slot_day"]).where((late >= 0) & (late < tolerance_minutes))
    met = fits.groupBy("dataset_id", "slot_day", "slot_time").agg(F.countDistinct("d").alias("runs"))

    due = lambda d: d * _DAY + F.col("slot_minute")
    days = F.sequence(F.floor((F.col("first") - tolerance_minutes) / _DAY), F.floor(F.col("last") / _DAY))
    covered = F.filter(
        days, lambda d: (weekday(d) == F.col("slot_day")) & (due(d) > F.col("first") - tolerance_minutes) & (due(d) <= F.col("last"))
    )
    known = F.col("slot_minute").isNotNull()
    out = slots.join(span, "dataset_id", "left").join(met, ["dataset_id", "slot_day", "slot_time"], "left").select(
        F.col("dataset_id").alias("datasetId"), "slot_day", "slot_time",
        F.when(known, F.when(F.col("first").isNull(), 0).otherwise(F.size(covered))).cast("bigint").alias("expected_runs"),
        F.when(known, F.coalesce("runs", F.lit(0))).cast("bigint").alias("runs_in_slot"),
    )
    return out.withColumn("adherence", F.when(F.col("expected_runs") > 0, F.col("runs_in_slot") / F.col("expected_runs")))


def schedule_adherence_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_adherence(read_table(spark, root, "schedule_bodies"), read_table(spark, root, "refresh_history"))
