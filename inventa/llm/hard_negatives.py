"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

1. Candidates are laid out along a Hilbert curve within their label and stored as
   Parquet rows of some hundred vectors each: the blocks.  A block's zone map is the
   least and the greatest value of each component.
2. Interval arithmetic on a zone map bounds the scores that an anchor can have with a
   block.  Only blocks whose bounds meet one of the anchors' windows are read again.
3. Anchors and blocks meet in units of bounded size: a stripe of blocks and a group of
   anchors.  There the bounds choose, for each anchor, the blocks to score, against the
   best scores found so far.  Each unit returns a few rows per window, from which the
   best are picked over all units.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.vectors import as_matrix, exact, packed, unpacked, whole_vectors

#: Vectors in a block, blocks in a stripe (on average) and anchors in a group.
BLOCK, STRIPE, GROUP = 512, 16, 4096
#: The curve runs through the first components, each cut into four ranges (two bits).
_CURVE_DIMENSIONS = 30
_NO_LIMIT = 1 << 62


def hilbert_key(vectors: np.ndarray) -> np.ndarray:
    """Place of each vector's direction on a Hilbert curve (Skilling, 2004), as 60-bit numbers."""
    x = vectors[:, :_CURVE_DIMENSIONS].astype(np.float64)
    spread = np.sqrt((vectors.astype(np.float64) ** 2).mean(1, keepdims=True))
    cells = np.digitize(x / np.maximum(spread, 1e-300), [-0.67, 0, 0.67]).T.astype(np.int64)  # quarters of a normal distribution
    for cell in cells:  # turn the halves so that the pieces of the curve meet
        upper = cell > 1
        swap = np.where(upper, 0, (cells[0] ^ cell) & 1)
        cells[0] ^= np.where(upper, 1, swap)
        cell ^= swap
    cells = np.bitwise_xor.accumulate(cells, 0)
    cells ^= np.where(cells[-1] > 1, 1, 0)
    key = np.zeros(len(vectors), np.int64)
    for bits in (cells >> 1, cells & 1):
        for bit in bits:
            key = key << 1 | bit
    return key


def _blocks(rows: DataFrame, length: int) -> DataFrame:
    """The rows as blocks of one label each: ``label, ids, vectors, least, greatest`` (packed integers)."""

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(hilbert_key(as_matrix(batch.column("vector"), length)), pa.int64()))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = (batch.column(c).to_numpy() for c in ("label", "id"))
            vectors = as_matrix(batch.column("vector"), length)
            starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])) if len(ids) else []
            cuts = [(a, min(a + BLOCK, end)) for start, end in zip(starts, [*starts[1:], len(ids)]) for a in range(start, end, BLOCK)]
            yield pa.record_batch({
                "label": pa.array([labels[a] for a, _ in cuts], pa.int64()),
                "ids": pa.array([packed(ids[a:b]) for a, b in cuts], pa.binary()),
                "vectors": pa.array([packed(vectors[a:b]) for a, b in cuts], pa.binary()),
                "least": pa.array([packed(vectors[a:b].min(0)) for a, b in cuts], pa.binary()),
                "greatest": pa.array([packed(vectors[a:b].max(0)) for a, b in cuts], pa.binary()),
            })

    keyed = rows.mapInArrow(with_key, "id long, label long, vector array<long>, key long")
    ordered = keyed.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id").drop("key")
    return ordered.mapInArrow(stored, "label long, ids binary, vectors binary, least binary, greatest binary")


def _bounds(vectors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each vector can have with anything between the two corners."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ least + down @ greatest, up @ greatest + down @ least


class _Group:
    """A group of anchors with their windows: least and greatest score of the rows wanted."""

    def __init__(self, table: pa.Table, length: int, same_label: bool):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        _, first, self.anchor = np.unique(self.ids, return_index=True, return_inverse=True)
        self.vectors = as_matrix(table.column("vector").combine_chunks(), length)[first]
        self.low, self.high = (table.column(c).to_numpy() for c in ("low", "high"))
        self.window, self.length, self.same_label = table.column("window").to_numpy(), length, same_label

    def reached(self, label: int, least: np.ndarray, greatest: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Which windows may hold scores of a block with this zone map."""
        vectors, least, greatest = exact(self.length, self.vectors, least, greatest)
        below, above = _bounds(vectors, least, greatest)
        return ((self.labels == label) == self.same_label) & (above[self.anchor] >= low) & (below[self.anchor] <= self.high)

    def best(self, blocks: pa.Table, most: int) -> pa.Table:
        """For each window the ``most`` highest scores among the blocks, ties by id."""
        low, found = self.low.copy(), []
        for block in blocks.to_pylist():
            at = np.flatnonzero(self.reached(block["label"], unpacked(block["least"]), unpacked(block["greatest"]), low))
            if not len(at):
                continue
            ids = unpacked(block["ids"])
            anchors, place = np.unique(self.anchor[at], return_inverse=True)
            mine, theirs = exact(self.length, self.vectors[anchors], unpacked(block["vectors"]).reshape(len(ids), -1))
            scores = np.clip(mine @ theirs.T, -_NO_LIMIT, _NO_LIMIT).astype(np.int64)[place]
            wanted = (scores >= low[at, None]) & (scores <= self.high[at, None]) & (ids != self.ids[at, None])
            many = np.flatnonzero(wanted.sum(1) > most)
            if len(many):  # what the best of this block leave behind is not wanted from any other
                last = np.partition(np.where(wanted[many], scores[many], -_NO_LIMIT), len(ids) - most, axis=1)[:, len(ids) - most]
                low[at[many]] = last
                wanted[many] &= scores[many] >= last[:, None]
            row, column = np.nonzero(wanted)
            found.append((at[row], scores[row, column], ids[column]))
        at, scores, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        keep = np.arange(len(at)) - np.searchsorted(at, at) < most
        at, scores, ids = at[keep], scores[keep], ids[keep]
        return pa.table({"id": self.ids[at], "window": self.window[at], "found": ids, "score": scores})


_FOUND = "id long, window long, found long, score long"


def _search(blocks: DataFrame, windows: DataFrame, stripes: int, length: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows of each window: ``id, window, found, score, rank``.

    ``windows`` has ``id, label, vector, window, low, high``.
    """
    groups = max(1, ceil(windows.count() / GROUP))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = windows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("stripe", every(stripes))
    offered = blocks.withColumn("part", every(groups))
    if not same_label:  # windows have a lower end, so zone maps alone tell which blocks can matter

        def needed(_, zones: pa.Table, table: pa.Table) -> pa.Table:
            group = _Group(table, length, same_label) if len(table) else None
            keep = [z for z in zones.to_pylist() if group and group.reached(z["label"], unpacked(z["least"]), unpacked(z["greatest"]), group.low).any()]
            return pa.table({c: pa.array([z[c] for z in keep], t) for c, t in (("block", pa.int64()), ("part", pa.int32()))})

        zones = offered.select("block", "stripe", "part", "label", "least", "greatest").groupBy("stripe", "part")
        chosen = zones.cogroup(spread.groupBy("stripe", "part")).applyInArrow(needed, "block long, part int")
        offered = offered.join(chosen, ["block", "part"], "left_semi")

    def searched(_, block: pa.Table, table: pa.Table) -> pa.Table:
        if not len(block) or not len(table):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "window", "found", "score")})
        return _Group(table, length, same_label).best(block, most)

    found = offered.groupBy("stripe", "part").cogroup(spread.groupBy("stripe", "part")).applyInArrow(searched, _FOUND)
    best = Window.partitionBy("id", "window").orderBy(F.col("score").desc(), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the components times ``scale``, rounded down.  The
    positives of an ``anchor`` row are the ``positives`` best other rows of its label.  For each,
    the ``negatives`` best rows of other labels are returned whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's; higher scores come first, then
    smaller ids.

    Rows without an id, a label or a usable vector take no part (see ``whole_vectors``).  Of rows
    with the same id, the one with the smallest label and vector stands for all.  Anchors
    without positives, positives without negatives, and empty tables give no rows.  Scores
    beyond 2**62 count as that.  Other columns are ignored.
    """
    spark = rows.sparkSession
    named = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    usable, length = whole_vectors(named.where("id is not null and label is not null"), scale, "vector")
    once = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*")
    once.write.parquet(path := fresh_dir(spark, "vectors"))
    once = spark.read.schema(once.schema).parquet(path)

    blocks = _blocks(once.select("id", "label", "vector"), length).withColumn("block", F.monotonically_increasing_id())
    blocks.write.parquet(path := fresh_dir(spark, "blocks"))
    blocks = spark.read.schema(blocks.schema).parquet(path)
    stripes = max(1, ceil(blocks.count() / STRIPE))
    blocks = blocks.withColumn("stripe", F.pmod(F.xxhash64("block"), F.lit(stripes)).cast("int"))

    anchors = once.where("anchor").drop("anchor")
    number = lambda n: F.lit(n).cast("long")
    everything = anchors.select("*", number(0).alias("window"), number(-_NO_LIMIT).alias("low"), number(_NO_LIMIT).alias("high"))
    found = _search(blocks, everything, stripes, length, positives, same_label=True)
    found.select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path := fresh_dir(spark, "positives"))
    near = spark.read.schema("id long, positive_id long, positive_score long").parquet(path)

    score = F.col("positive_score")  # in whole numbers: the least score rounded up, the greatest rounded down
    rest = lambda s: F.pmod(s, F.lit(100))
    part = lambda percent, s: F.call_function("div", s - rest(s), F.lit(100)) * percent + F.floor(rest(s) * percent / 100)
    windows = anchors.join(near, "id").select(
        "id", "label", "vector", F.col("positive_id").alias("window"), (-part(least_percent, -score)).alias("low"), part(most_percent, score).alias("high"),
    )
    best = _search(blocks, windows, stripes, length, negatives, same_label=False)
    return best.join(near.withColumnRenamed("positive_id", "window"), ["id", "window"]).select(
        F.col("id").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
