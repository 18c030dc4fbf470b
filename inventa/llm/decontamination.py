"""Find benchmark passages in a corpus by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern.  A cursor moves through a text by the shift
that the pair of words under it allows: as far as a whole pattern less one word
when no pattern holds that pair.  Where the shift is 0, the hash of the words that
end there selects the patterns to compare with the text word by word.  Cursors of
many stretches of text advance together as numpy arrays.

Words are runs of digits, letters and characters beyond ASCII, compared with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.llm.words import MULTIPLIER, Words, laid_out, mixed, slices

#: Words that one cursor covers.
_STRETCH = 256
_TABLE = 1 << 20

class PatternSet:
    """Search tables for patterns of one number of words."""

    def __init__(self, size: int, patterns: dict[bytes, list[int]], words: list[np.ndarray]):
        self.size, self.block = size, min(2, size)
        hashes = np.array(words, np.uint64).reshape(-1, size)
        self.shifts = np.full(_TABLE, size - self.block + 1, np.uint8 if size < 255 else np.int64)
        for end in range(self.block - 1, size):
            at = self._slot(hashes[:, end], hashes[:, end - self.block + 1])
            np.minimum.at(self.shifts, at, size - 1 - end)
        whole = self._whole(hashes.T)
        order = np.argsort(whole, kind="stable")
        self.whole, texts, items = whole[order], list(patterns), list(patterns.values())
        self.texts, self.items = [texts[i] for i in order], [items[i] for i in order]

    def _slot(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return (mixed(last + before * MULTIPLIER) & np.uint64(_TABLE - 1)).astype(np.int64)

    def _whole(self, columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for c in columns:
            total = total * MULTIPLIER + c
        return total

    def find(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """First word and items of each pattern found; patterns do not cross texts."""
        h, n, size = words.hashes, len(words.hashes), self.size
        at = np.maximum(np.arange(0, n, _STRETCH), size - 1)
        stop = np.minimum(np.arange(0, n, _STRETCH) + _STRETCH, n)
        hits = []
        while len(at):
            at, stop = at[at < stop], stop[at < stop]
            shift = self.shifts[self._slot(h[at], h[at - self.block + 1])].astype(np.int64)
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        first = np.sort(np.concatenate(hits)) - size + 1 if hits else np.zeros(0, np.int64)
        text = np.searchsorted(words.bounds, first, "right")
        first = first[first + size <= words.bounds[np.minimum(text, len(words.bounds) - 1)]]
        whole = self._whole([h[first + i] for i in range(size)])
        low, high = np.searchsorted(self.whole, whole), np.searchsorted(self.whole, whole, "right")
        for i in np.flatnonzero(high > low):
            there = words.joined(int(first[i]), size)
            for k in range(low[i], high[i]):
                if self.texts[k] == there:
                    yield int(first[i]), self.items[k]


def compile_patterns(items: list[tuple[str, str | None]], window: int) -> tuple[list[str], list[PatternSet]]:
    """Item ids, and search tables for the windows of their texts by number of words."""
    patterns: dict[int, dict[bytes, list[int]]] = {}
    hashes: dict[int, list[np.ndarray]] = {}
    words = laid_out([(text or "").encode("utf-8", "replace") for _, text in items])
    for item in range(len(items)):
        a, b = int(words.bounds[item]), int(words.bounds[item + 1])
        size = min(window, b - a)
        for first in range(a, b - size + 1) if size else ():
            known = patterns.setdefault(size, {})
            text = words.joined(first, size)
            if text not in known:
                known[text] = []
                hashes.setdefault(size, []).append(words.hashes[first : first + size])
            if item not in known[text]:
                known[text].append(item)
    return [i for i, _ in items], [PatternSet(n, p, hashes[n]) for n, p in patterns.items()]


def _scan(batches: Iterator[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
    ids, sets = tables.value
    for batch in batches:
        for row, texts in slices(batch):
            words = laid_out(texts)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            found: list[set[int]] = [set() for _ in texts]
            for patterns in sets:
                for first, items in patterns.find(words):
                    cover[first] += 1
                    cover[first + patterns.size] -= 1
                    found[int(np.searchsorted(words.bounds, first, "right")) - 1].update(items)
            hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            places = np.searchsorted(hit, words.bounds)
            inside = [(hit[a:b] - s).tolist() for a, b, s in zip(places, places[1:], words.bounds)]
            part = batch.slice(row, len(texts))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                "hit_words": pa.array(inside, pa.list_(pa.int64())),
                "item_ids": pa.array([[ids[i] for i in sorted(x)] for x in found], pa.list_(pa.string())),
            })


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about ``most`` characters."""
    held, size = [], 0
    for item, text in benchmark.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        if held and size + len(text or "") > most:
            yield held
            held, size = [], 0
        held.append((item, text))
        size += len(text or "")
    yield held


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 4_000_000,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_words, hit_words, item_ids``.

    ``hit_words`` are the places (from 0) of its words inside any occurrence of a
    benchmark window, ``item_ids`` the items (as text, sorted, each once) with such windows.
    Null texts have no words; items without words have no windows; repeated rows
    are each reported; an empty benchmark hits nothing.  Only the id and text
    columns are read.

    The benchmark goes to the executors in blocks of ``block_chars`` characters.
    One block, the usual case, takes one pass without a shuffle.  Further blocks
    take a pass each, and only documents that they hit are shuffled.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash bigint, n_words bigint, hit_words array<bigint>, item_ids array<string>"
    scans = []
    for items in _blocks(benchmark, item_column, item_text, block_chars):
        tables = documents.sparkSession.sparkContext.broadcast(compile_patterns(items, window))
        scans.append(rows.mapInArrow(lambda b, tables=tables: _scan(b, tables), schema))
    if len(scans) == 1:
        return scans[0].select("doc_id", "n_words", "hit_words", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"))
    key, hits = ["doc_id", "text_hash"], None
    for scan in scans:
        part = scan.where(F.size("hit_words") > 0).select(*key, "hit_words", "item_ids").dropDuplicates(key)
        hits = part if hits is None else hits.unionByName(part)
    merged = hits.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    counted = scans[0].select(*key, "n_words").alias("a")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    none = F.array()
    return counted.join(merged.alias("b"), same, "left").select(
        "a.doc_id", "n_words",
        F.coalesce("hit_words", none.cast("array<bigint>")).alias("hit_words"),
        F.coalesce("item_ids", none.cast("array<string>")).alias("item_ids"),
    )


def benchmark_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark windows of 10 words, and a digest of the items."""
    found = find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The documents, all columns as they are, whose ``text`` holds no benchmark window.

    Null and empty texts stay.  Documents are filtered where they lie, by one
    pass for each block of the benchmark.
    """

    def clean(batches: Iterator[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.record_batch({"text": batch.column("text")})
            for row, part in slices(texts):
                words = laid_out(part)
                hit = {int(np.searchsorted(words.bounds, first, "right")) - 1 for p in tables.value[1] for first, _ in p.find(words)}
                yield batch.slice(row, len(part)).filter(pa.array([i not in hit for i in range(len(part))]))

    for items in _blocks(benchmark, "item_id", "text", block_chars):
        tables = documents.sparkSession.sparkContext.broadcast(compile_patterns(items, window))
        documents = documents.mapInArrow(lambda b, tables=tables: clean(b, tables), documents.schema)
    return documents
