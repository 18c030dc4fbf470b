"""Sending GET requests from the executors and landing the answers as a response table.

A request table has key columns plus ``method``, ``url`` and ``body``.
:func:`fanout_fetch` spreads its rows over ``concurrency`` tasks; each task
sends its requests one after another through a *transport* and yields one
response row per request.  Concurrency is therefore bounded by the number of
tasks, whatever the cluster size.

Only GET is sent: Spark may run a task twice (retries, speculation, lost
executors), which is harmless for reads but not for writes.  Land the result
(:func:`land_responses`) before using it twice, so a second action does not
fetch again.

A transport is a picklable callable ``(method, url, body) -> (status_code,
body_text)``.  Credentials stay inside it and never enter a column or plan.
"""

from __future__ import annotations

import http.client
import json
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Task code runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWERS_HELD = 16

Transport = Callable[[str, str, "str | None"], "tuple[int, str | None]"]


class HttpTransport:
    """Sends requests to ``base_url`` with headers from ``headers()``.

    ``headers`` is called inside the task (for example to read a token from a
    secret store available on the executors).  429 and 5xx answers are retried
    up to ``retries`` times, waiting as the server's ``Retry-After`` asks or
    with jittered exponential back-off, so many tasks do not retry in step.
    """

    def __init__(self, base_url: str, headers: Callable[[], dict] | None = None, timeout: float = 60.0,
                 retries: int = 3, backoff: float = 2.0):
        self.base_url = base_url.rstrip("/") + "/"
        self.headers = headers
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, method: str, url: str, body: str | None) -> tuple[int, str | None]:
        data = body.encode() if body is not None else None
        hdrs = {"Content-Type": "application/json", **(self.headers() if self.headers else {})}
        attempt = 0
        while True:
            req = urllib.request.Request(self.base_url + url.lstrip("/"), data=data, headers=hdrs, method=method)
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                status, text = err.code, err.read().decode("utf-8", "replace")
                retry_after = err.headers.get("Retry-After") if err.headers else None
            except (OSError, http.client.HTTPException) as err:  # no connection, a timeout, or a broken answer
                status, retry_after = 504, None
                text = json.dumps({"error": {"code": type(err).__name__, "message": str(err)}})
            if (status == 429 or status >= 500) and attempt < self.retries:
                time.sleep(self._wait(attempt, retry_after))
                attempt += 1
                continue
            return status, text

    def _wait(self, attempt: int, retry_after: str | None) -> float:
        """Seconds to wait: the server's ``Retry-After`` when given, else back-off with jitter."""
        if retry_after and retry_after.strip().isdigit():
            return float(retry_after.strip())
        return self.backoff ** attempt * (0.5 + random.random())


def _fetch_batches(transport: Transport, keys: Sequence[str], arrow_schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a few answers at a time, so a task never holds many bodies
        for batch in (b.slice(i, ANSWERS_HELD) for b in batches for i in range(0, b.num_rows, ANSWERS_HELD)):
            rows = batch.to_pylist()
            out = {k: [] for k in keys}
            out.update(method=[], url=[], status_code=[], body=[], fetched_us=[])
            for row in rows:
                method = (row["method"] or "GET").upper()
                if method != "GET":
                    raise ValueError(f"only GET requests are sent from tasks, got {method}")
                status, text = transport(method, row["url"], row.get("body"))
                for k in keys:
                    out[k].append(row[k])
                out["method"].append(method)
                out["url"].append(row["url"])
                out["status_code"].append(int(status))
                out["body"].append(text)
                out["fetched_us"].append(int(time.time() * 1_000_000))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def fanout_fetch(requests: DataFrame, transport: Transport, concurrency: int = 8,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """One response row per request row: keys, method, url, seq, status_code, body, fetched_at.

    Rows with a NULL url are not sent.  ``seq`` is unique per response and
    larger within a task for later answers; ``fetched_at`` is when the answer
    arrived.
    """
    keys = list(keys) if keys is not None else [c for c in requests.columns if c not in ("method", "url", "body")]
    key_fields = [requests.schema[k] for k in keys]
    body = F.col("body") if "body" in requests.columns else F.lit(None).cast("string")
    todo = requests.where(F.col("url").isNotNull()).select(*keys, "method", "url", body.alias("body"))
    schema = T.StructType(key_fields + [
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_us", T.LongType()),
    ])
    fetched = todo.repartition(int(concurrency)).mapInArrow(_fetch_batches(transport, keys, to_arrow_schema(schema)), schema)
    return fetched.select(
        *keys, "method", "url", F.monotonically_increasing_id().alias("seq"), "status_code", "body",
        F.timestamp_micros("fetched_us").alias("fetched_at"),
    )


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and read them back, so later actions never fetch again."""
    responses.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)
