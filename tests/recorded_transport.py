"""A transport that answers requests from files written by Spark, so tests need no network."""

import hashlib
import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_key(method: str, url: str) -> str:
    """A stable file-safe key of a request (hex SHA-1 of method and URL)."""
    return hashlib.sha1(f"{method.upper()} {url}".encode()).hexdigest()


class RecordedTransport:
    """Answers requests from recorded files, for offline replays and tests.

    Answers live under ``root/bucket=<first two hex digits of the request
    key>/`` as text files whose lines are JSON objects ``{"key": str,
    "status": int, "body": str|null}``; a request reads only its bucket and
    the last matching line wins.  An unrecorded request answers 404.  The
    folder must be readable by plain file I/O on every executor.
    """

    def __init__(self, root: str):
        self.root = root[len("file:"):] if root.startswith("file:") else root

    def __call__(self, method: str, url: str, body: str | None) -> tuple[int, str | None]:
        key = request_key(method, url)
        folder = os.path.join(self.root, f"bucket={key[:2]}")
        answer = None
        if os.path.isdir(folder):
            for name in sorted(os.listdir(folder)):
                if name.startswith((".", "_")):
                    continue
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    for line in fh:
                        if key in line:
                            row = json.loads(line)
                            if row.get("key") == key:
                                answer = row
        if answer is None:
            return 404, '{"error":{"code":"NotRecorded","message":"no recorded answer"}}'
        return int(answer["status"]), answer.get("body")


def record_answers(answers: DataFrame, root: str) -> None:
    """Write recorded answers for :class:`RecordedTransport`.

    ``answers`` has ``method``, ``url``, ``status_code`` and ``body``, one
    row per request.  Answers are spread over at most 256 bucket folders by
    the first two hex digits of the request key.
    """
    key = F.sha1(F.concat(F.upper(F.coalesce("method", F.lit("GET"))), F.lit(" "), F.col("url")))
    keyed = answers.select(key.alias("key"), "status_code", "body")
    line = F.to_json(F.struct("key", F.col("status_code").alias("status"), "body"))
    keyed.select(F.substring("key", 1, 2).alias("bucket"), line.alias("value")).write.partitionBy("bucket").mode(
        "errorifexists"
    ).text(root)
