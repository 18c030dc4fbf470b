"""Pack tokenized documents into as few fixed-length training sequences as possible.

Which lengths share a sequence depends only on how many pieces there are of each
length, so the plan is made from a histogram with one entry per length and is no
larger for a larger corpus.  Making it is the cutting-stock problem:

1. its linear program over all ways to fill a sequence is solved approximately by
   multiplicative weights: every round prices the lengths, finds the fillings of
   highest price by a knapsack dynamic program, uses a share of them, and lowers
   the prices of lengths that are ahead of their share;
2. each filling's amount is rounded down;
3. pieces that rounding leaves over are packed best-fit, longest first.

The pieces themselves are then numbered within their length and look their place
up in the plan, without any sort or group over the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.tokens import default_tokenizer, word_encoder

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
_PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "part": pa.int32(), "nth": pa.int64()}

Filling = tuple[tuple[int, int], ...]


def _fill(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the length to take first in its dearest filling (0: none)."""
    worth, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth[room], first[room] = worth[room - 1], first[room - 1] if worth[room - 1] else 0
        if k := fitting[room]:
            total = worth[room - lengths[:k]] + prices[:k]
            best = int(total.argmax())
            if total[best] > worth[room]:
                worth[room], first[room] = total[best], lengths[best]
    return first


def _fractional(demand: dict[int, int], capacity: int, rounds: int) -> dict[Filling, float]:
    """Amounts of fillings that cover the demand, by multiplicative weights."""
    lengths = np.array(sorted(demand))
    place = {int(n): i for i, n in enumerate(lengths)}
    wanted = np.array([demand[int(n)] for n in lengths], float)
    covered, weights = np.zeros(len(lengths)), np.ones(len(lengths))
    used: dict[Filling, float] = defaultdict(float)
    for step in range(1, rounds + 1):
        share = wanted * step / rounds
        first = _fill(weights * lengths * (1 + 0.05 * lengths / capacity), lengths, capacity)
        for i in reversed(range(len(lengths))):
            if covered[i] >= share[i] - 1e-9:
                continue
            items, room = {i: 1}, capacity - int(lengths[i])
            while room > 0 and (n := int(first[room])):
                room, j = room - n, place[n]
                items[j] = items.get(j, 0) + 1
            amount = min((share[i] - covered[i]) / items[i], *((wanted[j] - covered[j]) / k for j, k in items.items()))
            if amount <= 0 or room > capacity // 500:
                continue
            for j, k in items.items():
                covered[j] += amount * k
            used[tuple(sorted((int(lengths[j]), k) for j, k in items.items()))] += amount
        weights *= np.exp(0.5 * np.clip((share - covered) / np.maximum(share, 1), -1, 1))
    return used


def _best_fit(left: dict[int, int], capacity: int) -> dict[Filling, int]:
    """Best-fit decreasing over counts: sequences that hold the same lengths are handled together."""
    open_: dict[int, dict[Filling, int]] = defaultdict(dict)
    rooms = 0  # bit r is set while some open sequence has room r

    def put(filling: Filling, length: int, each: int, times: int, room: int) -> None:
        nonlocal rooms
        key = (*filling, (length, each))
        open_[room][key] = open_[room].get(key, 0) + times
        rooms |= 1 << room

    for length in sorted(left, reverse=True):
        n = left[length]
        while n and (above := rooms >> length):
            room = length + (above & -above).bit_length() - 1
            filling, times = open_[room].popitem()
            if not open_[room]:
                rooms ^= 1 << room
            each = min(room // length, n)
            full = min(times, n // each)
            if times > full:
                open_[room][filling] = times - full
                rooms |= 1 << room
            put(filling, length, each, full, room - each * length)
            n -= each * full
        each = capacity // length
        if n >= each:
            put((), length, each, n // each, capacity - each * length)
        if n % each:
            put((), length, n % each, 1, capacity - n % each * length)
    out: dict[Filling, int] = defaultdict(int)
    for fillings in open_.values():
        for filling, times in fillings.items():
            out[filling] += times
    return out


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 16) -> list[tuple[Filling, int]]:
    """``(filling, times)``: fillings as (length, count) pairs that use up the histogram exactly."""
    left = {n: k for n, k in histogram.items() if k}
    plan: dict[Filling, int] = defaultdict(int)
    if whole := left.pop(capacity, 0):
        plan[((capacity, 1),)] = whole
    if left:
        for filling, amount in _fractional(left, capacity, rounds).items():
            if times := min([int(amount), *(left[n] // k for n, k in filling)]):
                plan[filling] += times
                for n, k in filling:
                    left[n] -= k * times
        for filling, times in _best_fit({n: k for n, k in left.items() if k}, capacity).items():
            plan[filling] += times
    return list(plan.items())


def _table(plan: list[tuple[Filling, int]]) -> tuple[np.ndarray, ...]:
    """The plan by length and number within the length: key, first sequence, pieces in each, offset."""
    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, each in filling:
            rows.append((length << 48 | given[length], sequence, each, offset))
            given[length] += each * times
            offset += length * each
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
    end, seen = np.array([end_id], "<u4").tobytes(), defaultdict(int)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = memoryview(encoder.encode(text.as_py()) + end)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                cut = ids[at : at + 4 * capacity]
                length = len(cut) // 4
                rows.append((doc_id, piece, at // 4, length, crc32(cut), part, seen[length]))
                seen[length] += 1
        columns = zip(*rows) if rows else [[]] * len(_PIECES)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECES.values())], names=list(_PIECES))


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
    id_column: str = "doc_id", text_column: str = "text", rounds: int = 16,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is its ids and ``end_id``; only a longer one than ``capacity``
    is cut, into full pieces and a rest.  A null or empty text is the end id
    alone; repeated rows are packed each; other columns are not read; an empty
    table gives no rows.  ``offset`` is the place in the sequence, without gaps.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "pieces")
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows.mapInArrow(lambda b: _cut(b, tokenizer, end_id, capacity), PIECES_SCHEMA).write.parquet(path)
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(path)
    counts = pieces.groupBy("part", "length").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = spark.sparkContext.broadcast(_table(plan_sequences(histogram, capacity, rounds)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, each, starts = table.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            rest = rank - (keys[at] & ((1 << 48) - 1))
            out = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            out["sequence_id"] = pa.array(sequences[at] + rest // each[at])
            out["offset"] = pa.array(starts[at] + rest % each[at] * length)
            yield pa.record_batch(out)

    return numbered.drop("part", "nth", "before").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )


def pack_documents_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents table, each text ended by id 1, into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer or default_tokenizer(), end_id=1)
