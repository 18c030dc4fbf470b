"""Schedule adherence against a brute-force computation on small tables built here."""

import datetime as dt
import json
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from inventa.plans import adherence

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
ZONES = {None: "UTC", "UTC": "UTC", "Tokyo Standard Time": "Asia/Tokyo", "Eastern Standard Time": "America/New_York"}
COLUMNS = "workspace_id string, dataset_id string, seq bigint, status_code int, body string"


def _brute_force(schedules, refreshes, tolerance=dt.timedelta(minutes=60)):
    out = {}
    for ds, s in schedules.items():
        if s.get("enabled") is False:
            continue
        zone = ZONES.get(s.get("localTimeZoneId"))
        starts = []
        if zone:
            starts = [(t.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None), kind) for d, t, kind in refreshes if d == ds and t]
        for day in {d for d in s["days"] if d}:
            for slot in {t for t in s["times"] if t}:
                if not zone:
                    out[(ds, day, slot)] = (None, None, None)
                    continue
                due = []
                if starts:
                    first, last = min(t for t, _ in starts), max(t for t, _ in starts)
                    at = dt.datetime.combine(first.date(), dt.time.fromisoformat(slot)) - dt.timedelta(days=1)
                    while at <= last:
                        if at > first - tolerance and DAYS[at.weekday()] == day:
                            due.append(at)
                        at += dt.timedelta(days=1)
                met = sum(any(kind == "Scheduled" and at <= t < at + tolerance for t, kind in starts) for at in due)
                out[(ds, day, slot)] = (len(due), met, met / len(due) if due else None)
    return out


def test_adherence_equals_brute_force(spark):
    # made-up schedules: other time zones, one unknown zone, one disabled, slots close to midnight, no days
    schedules = {
        "d1": {"days": ["Monday", "Wednesday", None], "times": ["07:00", "19:00", None]},
        "d2": {"days": ["Friday"], "times": ["23:30"], "localTimeZoneId": "UTC", "enabled": True},
        "d3": {"days": [], "times": ["01:00"]},
        "tokyo": {"days": ["Tuesday"], "times": ["08:00"], "localTimeZoneId": "Tokyo Standard Time"},
        "east": {"days": ["Monday", "Sunday"], "times": ["23:30", "06:00"], "localTimeZoneId": "Eastern Standard Time"},
        "nowhere": {"days": ["Monday"], "times": ["08:00"], "localTimeZoneId": "Moon Standard Time"},
        "off": {"days": ["Monday"], "times": ["07:00"], "enabled": False},
        "unseen": {"days": ["Monday"], "times": ["07:00"]},
    }
    t = dt.datetime
    refreshes = [
        ("d1", t(2026, 5, 4, 7, 10), "Scheduled"), ("d1", t(2026, 5, 4, 19, 30), "OnDemand"),
        ("d1", t(2026, 5, 6, 7, 59), "Scheduled"), ("d1", t(2026, 5, 11, 8, 1), "Scheduled"),
        ("d1", t(2026, 5, 13, 19, 0), "Scheduled"), ("d1", None, "Scheduled"),
        ("d2", t(2026, 5, 8, 23, 45), "Scheduled"), ("d2", t(2026, 5, 16, 0, 10), "Scheduled"),
        ("tokyo", t(2026, 5, 4, 23, 5), "Scheduled"), ("tokyo", t(2026, 5, 11, 23, 2), "Scheduled"),
        ("east", t(2026, 5, 4, 3, 31), "Scheduled"), ("east", t(2026, 5, 5, 4, 15), "Scheduled"), ("east", t(2026, 5, 11, 10, 0), "Scheduled"),
        ("nowhere", t(2026, 5, 4, 8, 0), "Scheduled"), ("off", t(2026, 5, 4, 7, 0), "Scheduled"),
    ]
    bodies = [("w", ds, i + 1, 200, json.dumps(s)) for i, (ds, s) in enumerate(schedules.items())]
    history = []
    for i, (ds, start, kind) in enumerate(refreshes):
        item = {"requestId": f"r{i}", "refreshType": kind, "status": "Completed",
                "startTime": start.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if start else "not a time"}
        history.append(("w", ds, 100 + i, 200, json.dumps({"value": [item]})))
    history.append(("w", "d1", 999, 500, '{"error":{"code":"x","message":"y"}}'))
    frames = [spark.createDataFrame(rows, COLUMNS).withColumn("fetched_at", F.current_timestamp()) for rows in (bodies, history)]
    got = {(r["datasetId"], r["slot_day"], r["slot_time"]): (r["expected_runs"], r["runs_in_slot"], r["adherence"])
           for r in adherence.schedule_adherence(*frames).collect()}
    assert got == _brute_force(schedules, refreshes)
    assert got[("tokyo", "Tuesday", "08:00")] == (2, 2, 1.0)
    assert got[("d2", "Friday", "23:30")] == (2, 2, 1.0)
