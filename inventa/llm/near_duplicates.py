"""Near-duplicate documents: Jaccard similarity of word 5-grams, with Bayesian pruning.

1. Documents with the same words in the same order are copies; one stands for all.
2. Bands of MinHash values put similar documents into common buckets.  Each bucket
   names its member of lowest hash as pivot, so the buckets of one group of
   near copies agree on a few pivots, and a document is sent once to each.
3. Within a pivot's group, pairs are compared by MinHash values, a few at a time.  A
   pair is dropped as soon as the probability that its similarity reaches the
   threshold, given the values seen, falls below a tolerance.  The rest is verified
   exactly on the 5-grams.  A large group is cut into blocks, and each pair of blocks
   is a unit of work of its own.
4. A unit returns a row per document, not per pair: its number of links and one
   linked document that connects it, from which connected components make classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.words import MULTIPLIER, laid_out, mixed, slices
from inventa.operators.graph import connected_components

SHINGLE = 5
#: 24 bands of 5 values find a pair of similarity 0.8 with probability 0.9999.
BANDS, ROWS = 24, 5
_HASHES = BANDS * ROWS
#: MinHash values compared between two looks at the posterior.
_STEP = 12
#: Documents and 5-grams in a block of a group.
_BLOCK_DOCS, _BLOCK_SHINGLES = 800, 400_000

_FACTORS = mixed(np.arange(1, _HASHES + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all 5-grams of some texts, each text's first place among them, and a hash of its words in order.

    A text of fewer words than five has one shingle of all of them; one without words has none.
    """
    words = laid_out(texts)
    h, n = words.hashes, np.diff(words.bounds)
    padded = np.append(h, np.zeros(SHINGLE, np.uint64))
    grams = np.zeros(len(h), np.uint64)
    place = np.arange(len(h)) - np.repeat(words.bounds[:-1], n)
    left = np.repeat(n, n) - place
    for i in range(SHINGLE):
        grams = grams * MULTIPLIER + np.where(left > i, padded[i : i + len(h)], np.uint64(0))
    keep = (left >= SHINGLE) | (place == 0)
    starts = np.concatenate([[0], np.cumsum(np.where(n, np.maximum(n - SHINGLE + 1, 1), 0))])
    order = mixed(h + mixed(place.astype(np.uint64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(order, dtype=np.uint64)])
    return mixed(grams[keep]), starts, sums[words.bounds[1:]] - sums[words.bounds[:-1]] + n.astype(np.uint64)


def signatures(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text; texts without shingles have the largest value throughout."""
    out = np.full((len(starts) - 1, _HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        for i, factor in enumerate(_FACTORS):
            out[full, i] = np.minimum.reduceat(((grams * factor) >> np.uint64(32)).astype(np.uint32), starts[full])
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each look, the fewest equal values with which a pair goes on.

    With a uniform prior, the posterior after m of k equal values is
    Beta(m + 1, k - m + 1), which exceeds t with the probability that k + 1 draws of
    chance t succeed m times at most.
    """
    out = []
    for k in range(_STEP, _HASHES + 1, _STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(k + 1, m) * threshold**m * (1 - threshold) ** (k + 1 - m)
        out.append(m)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch):
            grams, starts, order = shingles(texts)
            found = signatures(grams, starts)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for i in range(ROWS):
                bands = bands * MULTIPLIER + found[:, i::ROWS] + np.uint64(1)
            bands = mixed(bands + mixed(np.arange(BANDS, dtype=np.uint64))).view(np.int64)
            second = mixed(bands.view(np.uint64) * _FACTORS[:BANDS]).sum(1, dtype=np.uint64)
            n = np.diff(starts)
            offsets = np.concatenate([[0], np.cumsum(np.where(n, BANDS, 0))]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(row, len(texts)), "n": pa.array(n, pa.int64()),
                "words_1": pa.array(order.view(np.int64)), "words_2": pa.array(second.view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[n > 0].ravel())),
            })


def _links(rows: list[dict], least: list[int], threshold: float) -> Iterator[tuple[int, int, int]]:
    """``(document, links, root)`` for the linked documents of one unit of work."""
    pivot, one, other = rows[0]["pivot"], rows[0]["one"], rows[0]["other"]
    rows = list({r["doc_id"]: r for r in rows}.values())  # rows that repeat an id
    rows.sort(key=lambda r: (r["block"] != one, r["doc_id"]))
    first = sum(r["block"] == one for r in rows)
    grams, starts, _ = shingles([r["text"].encode("utf-8", "replace") for r in rows])
    signs = signatures(grams, starts)
    sets: list[set | None] = [None] * len(rows)
    pivots = [frozenset(r["pivots"]) for r in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def grams_of(i: int) -> set:
        if sets[i] is None:
            sets[i] = set(grams[starts[i] : starts[i + 1]].tolist())
        return sets[i]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(first if one != other else len(rows)):
        near = np.arange(first if one != other else i + 1, len(rows))
        equal = np.zeros(len(near), np.int64)
        for look, fewest in enumerate(least):
            part = slice(look * _STEP, (look + 1) * _STEP)
            equal = equal + (signs[near, part] == signs[i, part]).sum(1)
            near, equal = near[equal >= fewest], equal[equal >= fewest]
            if not len(near):
                break
        for j in near.tolist():
            if len(pivots[i]) > 1 and len(pivots[j]) > 1 and min(pivots[i] & pivots[j]) != pivot:
                continue  # the pair is another group's
            a, b = grams_of(i), grams_of(j)
            both = len(a & b)
            if both >= threshold * (len(a) + len(b) - both) - 1e-9:
                links[i] += rows[j]["copies"]
                links[j] += rows[i]["copies"]
                root[top(j)] = top(i)
    for i, n in enumerate(links):
        if n:
            yield rows[i]["doc_id"], n, rows[top(i)]["doc_id"]


def _compare(batches: Iterator[pa.RecordBatch], least: list[int], threshold: float) -> Iterator[pa.RecordBatch]:
    """Units of work lie together in their partition, one after the other."""
    unit, rows = None, []
    names = ["doc_id", "links", "root"]

    def result(rows: list[dict]) -> pa.RecordBatch:
        found = list(zip(*_links(rows, least, threshold))) or [[], [], []]
        return pa.record_batch([pa.array(c, pa.int64()) for c in found], names=names)

    for batch in batches:
        for row in batch.to_pylist():
            key = (row["pivot"], row["one"], row["other"])
            if key != unit and rows:
                yield result(rows)
                rows = []
            unit = key
            rows.append(row)
    if rows:
        yield result(rows)


def near_duplicate_classes(
    documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, class_id, links``.

    Two documents are linked if the Jaccard similarity of their 5-grams of words is
    ``threshold`` or more; ``links`` counts them, copies included.  Linked documents,
    directly or through others, share a ``class_id``, the smallest id among them.
    Texts without words, null ones too, link to nothing.  Repeated rows are copies.
    Ids are whole numbers; rows without one are linked to exact copies only.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def stored(df: DataFrame, label: str) -> DataFrame:
        df.write.parquet(path := fresh_dir(spark, label))
        return spark.read.parquet(path)

    signed = stored(texts.mapInArrow(_sign, "doc_id long, n long, words_1 long, words_2 long, bands array<long>"), "signatures")
    words = ["words_1", "words_2"]
    single = signed.where("n > 0").groupBy(*words).agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    single = stored(single, "distinct")
    # stored tables on both sides let Spark split a bucket that holds a large part of the rows
    banded = single.where("rep is not null").select("rep", "n", F.explode("bands").alias("band"))
    rank = F.struct(F.xxhash64("rep").alias("h"), F.col("rep").alias("rep"))
    buckets = stored(banded.groupBy("band").agg(F.min(rank).alias("low"), F.count("*").alias("size")).where("size > 1").select("band", F.col("low.rep").alias("pivot")), "buckets")
    members = stored(banded.join(buckets, "band").groupBy("rep").agg(F.first("n").alias("n"), F.collect_set("pivot").alias("pivots")), "members")
    groups = members.select("rep", "n", F.explode("pivots").alias("pivot"))
    blocks = F.ceil(F.greatest(F.count("*") / _BLOCK_DOCS, F.sum("n") / _BLOCK_SHINGLES))
    sizes = stored(groups.groupBy("pivot").agg(blocks.alias("blocks")), "sizes")
    block = F.pmod(F.xxhash64("rep"), "blocks")
    units = (
        groups.join(sizes, "pivot")
        .select("rep", "pivot", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .groupBy("rep").agg(F.collect_list(F.struct("pivot", "block", "with")).alias("units"))
    )
    about = members.select("rep", "pivots").join(single.select("rep", "copies"), "rep").join(units, "rep")
    work = texts.withColumnRenamed("doc_id", "rep").join(about, "rep")
    work = work.select("rep", "text", "copies", "pivots", F.explode("units").alias("u")).select(
        F.col("u.pivot").alias("pivot"), F.least("u.block", "u.with").alias("one"), F.greatest("u.block", "u.with").alias("other"),
        F.col("u.block").alias("block"), F.col("rep").alias("doc_id"), "text", "copies", "pivots",
    )
    key, least = ["pivot", "one", "other"], least_matches(threshold, tolerance)
    work = work.repartition(*key).sortWithinPartitions(*key)
    found = stored(work.mapInArrow(lambda b: _compare(b, least, threshold), "doc_id long, links long, root long"), "links")
    nodes = found.select(F.col("doc_id").alias("node"))
    groups = connected_components(nodes, found.where("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy(F.col("doc_id").alias("rep")).agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "rep"), "rep")
    classes = stored(single.select(*words, "rep", "copies").join(linked, "rep", "left").select(
        *words, F.coalesce("group_id", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    ), "classes")
    alone = signed.where("n = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return signed.where("n > 0").select("doc_id", *words).join(classes, words).select("doc_id", "class_id", "links").unionByName(alone)


def keep_one_of_each_class(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns, without those that are near copies of one with a smaller ``doc_id``.

    Of rows that repeat an id one stays.  Rows without an id cannot be told apart and all stay.
    """
    known = documents.where("doc_id is not null")
    kept = near_duplicate_classes(known, threshold).where("doc_id = class_id").select("doc_id")
    one = known.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.unionByName(documents.where("doc_id is null")).select(*documents.columns)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
