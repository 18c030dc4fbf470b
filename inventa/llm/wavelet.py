"""Token ids of a corpus in wavelet-matrix shards.

A shard holds the ids of consecutive documents as one wavelet matrix: a bit
plane for each bit of an id, highest bit first, where every plane lists the ids
in the order that the planes above left them (zeros first, then ones).  Counts
of ones at every 512th position make a rank query one table read and one short
bit count, so single ids, numbers of occurrences and places of an id are found
without decoding the shard.  Each shard is one compressed Parquet file of one
row, so readers may also fetch single columns, such as the document ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.tokens import default_tokenizer, word_encoder

#: Ids in a shard before it is closed.  Documents are never cut, so a longer document makes a longer shard.
SHARD_IDS = 1 << 22
_BLOCK = 512

SHARD_SCHEMA = (
    "part int, before bigint, n_ids bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "zeros array<bigint>, planes array<binary>, ranks array<binary>"
)
_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ("ranks", pa.list_(pa.binary())),
])


class WaveletMatrix:
    """Bit planes over ``n`` ids, with rank support."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        row = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in reversed(range(bits)):
            ones = (row & row.dtype.type(1 << level)) != 0
            plane = np.packbits(ones)
            planes.append(plane.tobytes())
            blocks = np.pad(plane, (0, -len(plane) % (_BLOCK // 8))).view(np.uint64)
            counts = np.bitwise_count(blocks).reshape(-1, _BLOCK // 64).sum(1, dtype=np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            row = np.concatenate([row.take(np.flatnonzero(~ones)), row.take(np.flatnonzero(ones))])
            zeros.append(int(len(ones) - counts.sum()))
        return cls(len(ids), zeros, planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids in their order, by undoing the planes from the last to the first."""
        row = np.zeros(self.n, np.uint32)
        for up, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n).view(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~ones)] = row[:zeros]
            above[np.flatnonzero(ones)] = row[zeros:] | np.uint32(1 << up)
            row = above
        return row

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // _BLOCK
        start, plane = block * _BLOCK // 8, self.planes[level]
        rest = int.from_bytes(plane[start : (i + 7) // 8], "big") >> (-i % 8)
        return int(np.frombuffer(self.ranks[level], "<u4", 1, 4 * block)[0]) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            before = self._ones(level, i)
            bit = self._ones(level, i + 1) - before
            found, i = found << 1 | bit, zeros + before if bit else i - before
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low = 0
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, end)
            low, end = (zeros + a, zeros + b) if token >> (len(self.zeros) - 1 - level) & 1 else (low - a, end - b)
        return low, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id among the first ``end`` positions (all by default)."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence (from 0) of an id; IndexError beyond the last."""
        low, high = self._range(token, self.n)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        i = low + nth
        for level in reversed(range(len(self.zeros))):
            zeros = self.zeros[level]
            want, one = (i - zeros, True) if i >= zeros else (i, False)
            lo, hi = 0, self.n - 1
            while lo < hi:
                mid = (lo + hi) // 2
                ones = self._ones(level, mid + 1)
                lo, hi = (lo, mid) if (ones if one else mid + 1 - ones) > want else (mid + 1, hi)
            i = lo
        return i


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
    end = np.array([end_id], "<u4").tobytes()
    doc_ids, ids, held, before = [], [], 0, 0

    def shard() -> pa.RecordBatch:
        m = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
        ends = np.cumsum([len(x) // 4 for x in ids])
        values = [part, before, m.n, doc_ids, ends, m.zeros, m.planes, m.ranks]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, _ARROW.types)], schema=_ARROW)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            ids.append(encoder.encode(text.as_py()) + end)
            held += len(ids[-1]) // 4
            if held >= size:
                yield shard()
                doc_ids, ids, held, before = [], [], 0, before + held
    if doc_ids:
        yield shard()


def write_token_shards(
    documents: DataFrame, path: str, tokenizer: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text", shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every whole text and write its ids, then ``end_id``, in ascending order of the id column.

    A null or empty text has only the end id.  Rows that repeat an id are kept,
    next to each other.  Other columns are not read.  An empty table writes no
    shard.  Rows are range-partitioned by id and streamed, so a task holds one
    shard at a time.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(lambda b: _shards(b, tokenizer, end_id, shard_ids), SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in range(batch.num_rows):
            row = {n: batch.column(n)[r] for n in batch.schema.names}
            n, zeros, planes, ranks = (row[k].as_py() for k in ("n_ids", "zeros", "planes", "ranks"))
            data = memoryview(WaveletMatrix(n, zeros, planes, ranks).decode().astype("<u4").tobytes())
            ends = row["doc_ends"].values.to_numpy()
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.record_batch({
                "doc_id": row["doc_ids"].values,
                "start": pa.array(starts + row["first"].as_py()),
                "n_tokens": pa.array(ends - starts),
                "ids_crc32": pa.array([crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
            })


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # one row for each task that wrote shards, whatever the corpus holds
    placed = shards.join(F.broadcast(offsets), "part").withColumn("first", F.col("offset") + F.col("before"))
    columns = ["first", "n_ids", "doc_ids", "doc_ends", "zeros", "planes", "ranks"]
    return placed.select(*columns).mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_shards_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token shards, each text ended by id 2, and read its digests back."""
    path = fresh_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer or default_tokenizer(), end_id=2)
    return read_token_digests(spark, path)
