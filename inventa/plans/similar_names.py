"""Dataset names that differ by a typing error or two."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.operators.relational import own_shuffle
from inventa.plans.inventory import dataset_items
from inventa.sources.landed import read_table

# An odd multiplier and its inverse modulo 2**64, so that a hash can be moved by one place either way.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
#: Hashes sent on at a time.
_BATCH = 200_000
#: Names of up to so many characters are shortened everywhere, longer ones only where they can differ from another.
_SHORT = 40
_STRETCHES = ["start_1", "end_1", "start_2", "end_2"]


class Hashed:
    """A text that gives the hash of what is left of it without two stretches, in constant time."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        codes = (codes ^ (codes << np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(29)
        places, self.back = (np.cumprod(np.r_[np.uint64(1), np.full(len(codes), x)]) for x in (_STEP, _BACK))
        self.sums = np.r_[np.uint64(0), np.cumsum(codes * places[:-1])]

    def without(self, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
        """Hashes without the characters from ``a`` to before ``b`` and from ``c`` to before ``d``."""
        sums, back = self.sums, self.back
        return sums[a] + (sums[c] - sums[b]) * back[b - a] + (sums[-1] - sums[d]) * back[b - a + d - c]

    def within(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the characters from ``a`` to before ``b``."""
        return (self.sums[b] - self.sums[a]) * self.back[a]


def shortened(text: Hashed, start_1: int, end_1: int, start_2: int, end_2: int) -> Iterator[np.ndarray]:
    """Hashes of all texts that arise by leaving out at most one character of each stretch.

    Twice the same stretch stands for at most two characters of it.
    """
    rows = max(1, _BATCH // (end_2 - start_2 + 1))
    for first in range(start_1, end_1 + 1, rows):
        a, c = np.meshgrid(np.arange(first, min(first + rows, end_1 + 1)), np.arange(start_2, end_2 + 1), indexing="ij")
        b, d = np.minimum(a + 1, end_1), np.minimum(c + 1, end_2)  # at its end, nothing of a stretch is left out
        ordered = b <= c
        yield np.unique(text.without(a[ordered], b[ordered], c[ordered], d[ordered]))


def differing(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a text can differ from one that is as long or up to two characters shorter, and a number for each case.

    The other text is cut into about as many parts as each has characters.  Two edits are in one part or in two;
    the rest is equal, moved by what the parts before it have gained.  There are about three cases per character.
    """
    places, cases = [], []
    for gap in range(3):
        other = length - gap
        parts = isqrt(other)
        edges = np.arange(parts + 1) * other // parts
        one, (i, j) = np.arange(parts), np.triu_indices(parts, 1)
        places.append(np.stack([edges[:-1], edges[1:] + gap] * 2))
        cases.append((other * parts + one) * parts + one)
        for gain in range(gap - 1, 2):  # of the first part; that of the second is gap - gain
            places.append(np.stack([edges[i], edges[i + 1] + gain, edges[j] + gain, edges[j + 1] + gap]))
            cases.append((other * parts + i) * parts + j)
    return np.concatenate(places, axis=1), np.concatenate(cases)


def _sent(found: Iterator[tuple[int, np.ndarray]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of ``n`` and ``columns`` from arrays with a row for each column, several together."""
    held, size = [], 0
    for number, rows in found:
        held.append(np.vstack([np.full(rows.shape[1], number), rows]))
        size += rows.shape[1]
        if size >= _BATCH:
            yield pd.DataFrame(np.hstack(held).T, columns=["n", *columns])
            held, size = [], 0
    if held:
        yield pd.DataFrame(np.hstack(held).T, columns=["n", *columns])


def _rests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found():
        for batch in batches:
            for number, name in zip(batch["n"], batch["name"]):
                places, cases = differing(len(name))
                a, b, c, d = places
                text = Hashed(name)
                rest = text.without(a, b, np.maximum(b, c), d) + cases.astype(np.uint64) * _STEP
                yield number, np.vstack([np.stack([rest, text.within(a, b), text.within(c, d)]).view(np.int64), places])

    return _sent(found(), ["rest", "text_1", "text_2", *_STRETCHES])


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found():
        for batch in batches:
            for number, name, *stretches in batch[["n", "name", *_STRETCHES]].itertuples(index=False):
                for some in shortened(Hashed(name), *stretches):
                    yield number, some.view(np.int64)[None]

    return _sent(found(), ["h"])


def similar_names(names: DataFrame) -> DataFrame:
    """``name_a, name_b, distance, datasets_a, datasets_b``: pairs of names at most two edits apart.

    ``names`` has distinct non-empty ``name`` values and ``datasets``.  Two names within two edits share a text that
    arises from each by leaving out at most two characters, so only names that share one are compared.
    A name of n characters has about n * n / 2 such texts.  Longer names are therefore shortened only in those parts
    outside of which they equal another name; most equal none and are done after about 3 * n hashes.

    Few bytes of names give many hashes, which Spark does not foresee: the number of tasks is set, and the joins
    are merge joins, as no side is sure to fit into memory.
    """
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = own_shuffle(names.repartition(tasks, "name").withColumn("n", F.monotonically_increasing_id()))
    length = F.length("name")
    places = ", ".join(f"{c} long" for c in _STRETCHES)
    rests = numbered.where(length >= _SHORT - 1).select("n", "name").mapInPandas(_rests, f"n long, rest long, text_1 long, text_2 long, {places}")
    # With an edit in each of two parts, names differ in both; many that differ in one part only meet there once.
    shared = own_shuffle(rests.groupBy("rest").agg(F.expr("min(n) < max(n) and min(text_1) < max(text_1) and min(text_2) < max(text_2)").alias("differ")).where("differ").select("rest"))
    partly = rests.join(shared.hint("merge"), "rest").select("n", *_STRETCHES).distinct()
    long = partly.join(numbered.select("n", "name").hint("merge"), "n").select("n", "name", *_STRETCHES)
    whole = [F.lit(0).cast("long"), length.cast("long")] * 2
    short = numbered.where(length <= _SHORT).select("n", "name", *[w.alias(c) for w, c in zip(whole, _STRETCHES)])
    variants = short.union(long).repartition(tasks, "n", "start_1", "start_2").mapInPandas(_variants, "n long, h long")
    pairs = variants.select(F.col("n").alias("a"), "h").join(variants.select(F.col("n").alias("b"), "h").hint("merge"), "h").where("a < b").select("a", "b").distinct()
    side = lambda c: numbered.select(F.col("n").alias(c), F.struct("name", "datasets").alias(f"{c}_name")).hint("merge")
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("distance", F.levenshtein("a_name.name", "b_name.name", 2))
    first, second = F.least("a_name", "b_name"), F.greatest("a_name", "b_name")
    return both.where("distance between 1 and 2").select(
        first["name"].alias("name_a"), second["name"].alias("name_b"), "distance", first["datasets"].alias("datasets_a"), second["datasets"].alias("datasets_b")
    )


def similar_dataset_names(dataset_pages: DataFrame) -> DataFrame:
    """Similar names in the latest snapshot, each with the number of datasets that have it."""
    items = dataset_items(dataset_pages, dedup=False).where("name <> ''")
    return similar_names(items.groupBy("name").agg(F.countDistinct("id").alias("datasets")))


def similar_dataset_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_dataset_names(read_table(spark, root, "dataset_pages"))
