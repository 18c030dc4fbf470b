"""When a dataset's refreshes became lastingly slower.

The logarithms of a dataset's durations, in order of time, are cut into parts of about
constant level: the cut that costs least, where values cost their squared distance from their part's
mean and each further part a fixed amount.  It is found exactly, from running sums, by dynamic programming
that drops starting points which can no longer be part of the best cut (Killick et al.,
2012), so the work grows about in line with the series.

Refreshes of one dataset follow one another, so its series is bounded by the time covered: a year
of refreshes that take a minute each is half a million pairs of numbers, which a task holds easily.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.functions.text import parse_instant
from inventa.operators.envelope import envelope_unnest
from inventa.sources.landed import read_table

#: Fewest refreshes in a part; what a further part costs, in units of ln(n) times the noise.
LEAST, PRICE = 5, 5.0


def change_points(values: np.ndarray, least: int = LEAST, price: float = PRICE) -> list[int]:
    """Where the parts of the best cut begin, without the first.

    The noise is half the mean squared difference between neighbours; a series without any, or of fewer
    than two parts' values, has no cut.
    """
    n = len(values)
    noise = float((np.diff(values) ** 2).mean()) / 2 if n > 1 else 0.0
    if n < 2 * least or noise <= 0:
        return []
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    extra = price * np.log(n) * noise
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -extra
    open_, until = np.array([0]), np.array([n + 1])  # possible starts of the last part, and how long each stays possible
    for end in range(least, n + 1):
        if end >= 2 * least:
            open_, until = np.append(open_, end - least), np.append(until, n + 1)
        keep = until > end
        open_, until = open_[keep], until[keep]
        cost = best[open_] + squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        least_cost = int(cost.argmin())
        best[end], start[end] = cost[least_cost] + extra, open_[least_cost]
        # what costs more than a cut here would, also does for every end that leaves room for a part behind it
        until = np.where(cost > best[end] + 1e-9 * (1 + squares[end]), np.minimum(until, end + least), until)
    cuts, at = [], n
    while start[at]:
        at = int(start[at])
        cuts.append(at)
    return cuts[::-1]


def _slower(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["started", "requestId"], na_position="first")
    values = series["log_seconds"].to_numpy()
    bounds = [0, *change_points(values), len(values)]
    means = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
    rows = [
        (series["dataset_id"].iloc[0], int(series["started"].iloc[cut]), float(np.exp(before)), float(np.exp(after)))
        for cut, before, after in zip(bounds[1:], means, means[1:]) if after > before
    ]
    return pd.DataFrame(rows, columns=["datasetId", "changed", "before_seconds", "after_seconds"])


def duration_changes(refreshes: DataFrame) -> DataFrame:
    """``datasetId, changed_at, before_seconds, after_seconds``: each change to a slower level.

    ``refreshes`` has ``dataset_id, requestId, startTime, endTime, status``, each refresh once.  Only completed ones that took
    time count.  ``changed_at`` is the start of the first slower refresh; the seconds are
    geometric means of the parts before and behind.
    """
    started, ended = F.unix_micros(parse_instant("startTime")), F.unix_micros(parse_instant("endTime"))
    done = refreshes.where("status = 'Completed'").select("dataset_id", "requestId", started.alias("started"), ended.alias("ended")).where("ended > started")
    series = done.select("dataset_id", "requestId", "started", F.log((F.col("ended") - F.col("started")) / 1e6).alias("log_seconds"))
    found = series.groupBy("dataset_id").applyInPandas(_slower, "datasetId string, changed long, before_seconds double, after_seconds double")
    return found.select("datasetId", F.timestamp_micros("changed").alias("changed_at"), "before_seconds", "after_seconds")


def refresh_duration_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Changes in the long refresh record of the second tenant; of repeated answers about a refresh the last counts."""
    answers = read_table(spark, root, "tenant2_responses").where("resource = 'refreshes' and dataset_id is not null")
    items = envelope_unnest(answers.select("dataset_id", "seq", "status_code", "body"), schemas.REFRESH_ITEM_BRIEF, ("dataset_id", "seq"), dedup=False)
    last = items.groupBy("dataset_id", "requestId").agg(F.max(F.struct("seq", "pos", "startTime", "endTime", "status")).alias("r"))
    return duration_changes(last.select("dataset_id", "requestId", "r.startTime", "r.endTime", "r.status"))
