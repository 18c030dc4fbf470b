"""New refresh times: what they keep, and how level the load gets, counted run by run."""

import datetime as dt
import random
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from inventa.plans.adherence import TIME_ZONES, WEEKDAYS
from inventa.plans.capacity import workspace_capacities
from inventa.plans.history import duration_stats
from inventa.plans.rebalancing import schedule_rebalancing, schedule_rebalancing_job
from inventa.plans.refresh import distinct_refreshes, latest_schedules
from inventa.sources.landed import latest_snapshots, read_table


def check(found, schedules, seconds, capacities, at):
    """``schedules`` by dataset: workspace, days, times, zone name."""
    expected, moved = {}, defaultdict(dict)
    for dataset, (_, days, times, _) in schedules.items():
        times = {t for t in times or [] if t and len(t) == 5}
        if times and set(days or []) & set(WEEKDAYS):
            expected[dataset] = times
    for x in found:
        assert x.old_time not in moved[x.datasetId] and (x.new_time == x.old_time or x.new_time[3:] in ("00", "30"))
        assert x.capacityId == capacities.get(schedules[x.datasetId][0])
        moved[x.datasetId][x.old_time] = x.new_time
    assert {d: set(m) for d, m in moved.items()} == expected
    assert all(len(set(m.values())) == len(m) for m in moved.values())

    load, runs, heaviest = defaultdict(lambda: ([0.0] * 336, [0.0] * 336)), defaultdict(int), defaultdict(float)
    for dataset, pairs in moved.items():
        workspace, days, _, zone = schedules[dataset]
        ahead = at.astimezone(ZoneInfo(TIME_ZONES.get(zone or "UTC", "UTC"))).utcoffset().total_seconds() // 60
        capacity, weight = capacities.get(workspace), seconds.get(dataset, 300)
        heaviest[capacity] = max(heaviest[capacity], weight)
        for day in set(days) & set(WEEKDAYS):
            for pair in pairs.items():
                for half_hours, t in zip(load[capacity], pair):
                    minute = WEEKDAYS.index(day) * 1440 + int(t[:2]) * 60 + int(t[3:]) - ahead
                    half_hours[int(minute // 30 % 336)] += weight
            runs[capacity] += len(pairs)
    for capacity, (old, new) in load.items():
        assert max(new) <= max(old) * (1 + 1e-9)
        if runs[capacity] >= 500:
            floor = max(sum(old) / 336, heaviest[capacity])
            assert max(new) <= max(old) - 0.75 * (max(old) - floor) + 1e-6
    return runs


def test_schedules_of_the_tables(spark, roots, data_dir_all):
    for root in [*roots.values(), f"{data_dir_all}/sf0.01"]:
        schedules = {
            x.dataset_id: (x.workspace_id, x.days, x.times, x.localTimeZoneId)
            for x in latest_schedules(read_table(spark, root, "schedule_bodies"), "workspace_id").where("enabled is null or enabled").collect()
        }
        seconds = {x.datasetId: x.mean_seconds for x in duration_stats(distinct_refreshes(read_table(spark, root, "refresh_history"))).collect()}
        pages = read_table(spark, root, "workspace_pages")
        capacities = {x.workspace_id: x.capacityId for x in workspace_capacities(pages).collect()}
        at = dt.datetime.fromtimestamp(latest_snapshots(pages)[0] / 1e6, dt.timezone.utc)
        check(schedule_rebalancing_job(spark, root).collect(), schedules, seconds, capacities, at)


@pytest.mark.parametrize("share", [20_000, 1_500])
def test_a_crowded_capacity_is_levelled(spark, share):
    # made-up schedules: nearly all datasets refresh at seven on working days; some answers are odd
    r, schedules = random.Random(2), {}
    for i in range(900):
        times = r.choice([["07:00"], ["07:00", "07:15"], ["07:10", "12:00", "07:10"]])
        schedules[f"d{i}"] = "w", r.choice([WEEKDAYS[:5], WEEKDAYS, ["Monday"]]), times, r.choice([None, "India Standard Time", "Nowhere"])
    schedules["full"] = "w", ["Friday"], [f"{h:02}:{m:02}" for h in range(24) for m in (0, 30)], "UTC"
    schedules |= {"never": ("w", [], ["07:00"], None), "unreadable": ("w", ["Someday", None], ["07:00"], None), "elsewhere": ("x", ["Sunday"], ["7h", None, "23:59"], None)}
    text = lambda v: "null" if v is None else f'"{v}"'
    bodies = [
        (w, d, i, 200, f'{{"days":[{",".join(map(text, days))}],"times":[{",".join(map(text, times))}],"localTimeZoneId":{text(zone)}}}')
        for i, (d, (w, days, times, zone)) in enumerate(schedules.items())
    ]
    bodies.append(("w", "off", 5000, 200, '{"days":["Monday"],"times":["07:00"],"enabled":false}'))
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    answers = "workspace_id string, dataset_id string, seq long, status_code int, body string"
    found = schedule_rebalancing(
        spark.createDataFrame(bodies, answers), spark.createDataFrame([], answers),
        spark.createDataFrame([(at, 1, 200, '{"value":[{"id":"w","name":"W","capacityId":"c"}]}')], "snapshot_at timestamp, seq long, status_code int, body string"),
        share=share,
    )
    schedules["elsewhere"] = "x", ["Sunday"], ["23:59"], None
    assert check(found.collect(), schedules, {}, {"w": "C"}, at)["C"] > 3000
