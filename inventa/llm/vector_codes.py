"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts.  Most parts keep their entry, which bounds can show
without measuring: the distance to the own entry from above, that to any other from
below.  A bound is stored with the round in which it was measured, and all earlier
codebooks are kept.  An entry that went to and fro has then moved only from where it was
in that round to where it is now, which is less than the sum of its steps, so bounds stay
sharp for longer (Newling and Fleuret, 2016, call them norm-of-sum bounds).  Parts whose
bounds no longer settle the matter are measured against all entries.

Each round reads and writes a table of packed vectors with their bounds; only sums per
codebook entry reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.vectors import as_matrix, exact, packed, unpacked, whole_vectors

#: How far apart two bounds must be, beyond rounding and ties: absolute and relative.
_MARGIN, _ROUNDING = 1e-3, 1e-9


def _squared(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of rows to entries, exact."""
    x, book = exact(x.shape[1], x, book)
    return (x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)


class Assignment:
    """For some vectors and one part: the entry of each, bounds on its distance and on that to any other, and their rounds."""

    def __init__(self, n: int):
        self.entry, self.above_round, self.below_round = (np.zeros(n, np.uint8) for _ in range(3))
        self.above, self.below = np.full(n, np.inf, np.float32), np.zeros(n, np.float32)

    def update(self, x: np.ndarray, history: list[np.ndarray]) -> int:
        """Assign to the newest codebook of ``history``; returns how many vectors were measured against all entries."""
        now, last = history[-1], len(history) - 1
        moved = np.stack([np.sqrt(((now - old).astype(np.float64) ** 2).sum(1)) for old in history])  # by round and entry
        farthest = np.stack([np.where(np.eye(len(now), dtype=bool), 0, m).max(1) for m in moved])  # of all entries but one
        below = self.below * (1 - _ROUNDING) - farthest[self.below_round, self.entry] - _MARGIN
        open_ = np.flatnonzero(self.above + moved[self.above_round, self.entry] >= below)
        own = np.sqrt(self.distance(x[open_], now, self.entry[open_]).astype(np.float64))
        self.above[open_], self.above_round[open_] = np.nextafter(own.astype(np.float32), np.float32(np.inf)), last
        open_ = open_[own >= below[open_]]
        if len(open_):
            found = _squared(x[open_], now)
            entry = found.argmin(1)  # the first of equals
            rows = np.arange(len(open_))
            self.above[open_] = np.nextafter(np.sqrt(found[rows, entry].astype(np.float64)).astype(np.float32), np.float32(np.inf))
            found[rows, entry] = found.max() + 1
            second = np.sqrt(found.min(1).astype(np.float64)) if len(now) > 1 else np.full(len(rows), np.inf)
            self.below[open_] = np.nextafter(second.astype(np.float32), np.float32(0))
            self.entry[open_], self.below_round[open_] = entry, last
        return len(open_)

    @staticmethod
    def distance(x: np.ndarray, book: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Squared distance of each row to its entry, exact."""
        x, book = exact(x.shape[1], x, book)
        return ((x - book[entry]) ** 2).sum(1)

    def stored(self) -> bytes:
        return b"".join(a.tobytes() for a in (self.above, self.below, self.entry, self.above_round, self.below_round))

    @classmethod
    def restored(cls, data: bytes) -> Assignment:
        out, n = cls(0), len(data) // 11
        out.above, out.below = np.frombuffer(data, np.float32, 2 * n).reshape(2, n).copy()
        out.entry, out.above_round, out.below_round = np.frombuffer(data, np.uint8, offset=8 * n).reshape(3, n).copy()
        return out


def _assigned(chunks: DataFrame, history: list[list[np.ndarray]], parts: int) -> DataFrame:
    """The chunks with their bounds brought up to the newest codebooks."""

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = []
            for row in batch.select(["n", "vectors", "bounds"]).to_pylist():
                vectors = unpacked(row["vectors"]).reshape(row["n"], parts, -1)
                found = [Assignment.restored(b) for b in row["bounds"]] if row["bounds"] else [Assignment(row["n"]) for _ in range(parts)]
                for p, a in enumerate(found):
                    a.update(vectors[:, p], [books[p] for books in history])
                bounds.append([a.stored() for a in found])
            yield pa.record_batch({n: batch.column(n) for n in batch.schema.names} | {"bounds": pa.array(bounds, pa.list_(pa.binary()))})

    return chunks.mapInArrow(updated, chunks.schema)


def _means(chunks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry's mean part, rounded down; entries without parts stay."""
    parts, width = len(books), books[0].shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, len(books[0]), width), np.int64), np.zeros((parts, len(books[0])), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                vectors = unpacked(row["vectors"]).reshape(row["n"], parts, width)
                for p, data in enumerate(row["bounds"]):
                    entry = Assignment.restored(data).entry
                    np.add.at(sums[p], entry, vectors[:, p])
                    counts[p] += np.bincount(entry, minlength=len(counts[p]))
        part, entry = np.nonzero(counts)
        yield pa.record_batch({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(counts[part, entry]),
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
        })

    found = chunks.select("n", "vectors", "bounds").mapInArrow(summed, "part int, entry int, n long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    out = [book.copy() for book in books]
    for r in totals.collect():  # at most one row per entry
        out[r.part][r.entry] = [s // r.n for s in r.sums]
    return out


def encode_vectors(
    rows: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4,
    id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = ("label",),
) -> tuple[DataFrame, list[np.ndarray]]:
    """``id, code, error`` and the ``keep`` columns of every usable row, and the final codebook of each part.

    Components are multiplied by ``scale`` and rounded down.  The first codebooks are the
    vectors with the ``entries`` (256 at most) smallest ids, ties by vector.  ``code`` is an array
    with the entry of each part, the lower one of equally near entries; ``error`` is the sum of squared
    distances.  Rows without a usable vector are left out (see ``whole_vectors``); repeated rows
    are all encoded.  An empty table gives no rows and empty codebooks.
    """
    spark = rows.sparkSession
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    named = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.struct(F.lit(0), *kept).alias("kept"))
    usable, length = whole_vectors(named, scale, "vector", multiple_of=parts)
    first = usable.select("id", "vector").orderBy("id", "vector").limit(min(entries, 256)).collect()
    books = list(np.array([r.vector for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2))
    others = [f for f in usable.schema if f.name != "vector"]

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = {n: pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(n)) for n in ("id", "kept")}
                vectors = pa.array([packed(as_matrix(batch.column("vector"), length))], pa.binary())
                yield pa.record_batch(lists | {"n": pa.array([batch.num_rows], pa.int32()), "vectors": vectors, "bounds": pa.array([None], pa.list_(pa.binary()))})

    types = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in others)
    chunks = usable.mapInArrow(chunked, f"{types}, n int, vectors binary, bounds array<binary>")
    history = [books]
    for at in range(rounds + 1 if first else 0):
        _assigned(chunks, history, parts).write.parquet(path := fresh_dir(spark, "vector_codes"))
        chunks = spark.read.schema(chunks.schema).parquet(path)
        if at < rounds:
            history.append(_means(chunks, history[-1]))
    final = history[-1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["n", "vectors", "bounds"]).to_pylist()):
                vectors = unpacked(row["vectors"]).reshape(row["n"], parts, -1)
                entry = [Assignment.restored(b).entry for b in row["bounds"]]
                error = sum(Assignment.distance(vectors[:, p], final[p], e) for p, e in enumerate(entry))
                yield pa.record_batch({
                    "id": batch.column("id")[i].values, "kept": batch.column("kept")[i].values,
                    "code": pa.array(list(np.stack(entry, 1).astype(np.int32)), pa.list_(pa.int32())), "error": pa.array(error.astype(np.int64)),
                })

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    codes = chunks.where("n > 0").mapInArrow(coded, f"{types}, code array<int>, error long")
    return codes.select(F.col("id").alias(id_column), *[F.col(f"kept.kept_{i}").alias(c) for i, c in enumerate(keep)], "code", "error"), final


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as comma-separated text, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label and a digest of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    codes.write.parquet(path := fresh_dir(spark, "codes"))
    codes = spark.read.schema(codes.schema).parquet(path)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
