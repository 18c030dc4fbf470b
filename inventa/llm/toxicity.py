"""Toxicity scores by vote of the nearest labelled examples.

Texts are TF-IDF vectors over all their words and word beginnings.  A term that is found
more often in toxic examples than in others weighs more, because most of a toxic text reads like any
other; every term counts, so each text that shares one with an example has neighbours.

The examples' vectors form an inverted index whose lists are cut into blocks of examples,
each with its greatest value.  Lists of common terms are full and multiplied as a
matrix.  With the best scores these give, the blocks' greatest values show which blocks of
the other lists can still change a text's nearest examples; only those are read.  So
the nearest are exact; common terms' values are stored in single precision.  Neighbours vote with their squared cosine, and a logistic curve fitted on the
examples (each judged by the others) turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.llm.language import held_out
from inventa.llm.words import laid_out, mixed, slices

#: Letters in a word's beginning.
_BEGINNING = 4
#: Texts compared with the examples at once, and examples in a block.
_BATCH, _BLOCK = 64, 64
#: Terms in a larger share of the examples have full lists.
_COMMON = 0.05
#: Weight of a term that does not speak for the label; one that surely does has 1 more.
_PLAIN = 0.15
#: Error allowed for in scores of single precision.
_ROUGH = 1e-5


def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words of some texts and the beginnings of the longer ones, as hashes, and the text of each."""
    words = laid_out(texts)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    if not len(owners):
        return owners, np.zeros(0, np.uint64)
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)  # first byte of each character
    fifth = np.append(letters, np.full(_BEGINNING, len(words.data)))[np.searchsorted(letters, words.starts) + _BEGINNING]
    longer = np.flatnonzero(fifth < words.ends)
    start, size = words.starts[longer], (fifth - words.starts)[longer]
    beginning = np.zeros(len(longer), np.uint64)
    for i in range(8):
        byte = words.data[np.minimum(start + i, len(words.data) - 1)].astype(np.uint64)
        beginning |= np.where(i < size, byte, 0).astype(np.uint64) << np.uint64(8 * i)
    return np.concatenate([owners, owners[longer]]), np.concatenate([words.hashes, mixed(beginning + np.uint64(1))])


def counted(owners: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (owner, column) once, in order, and how often it came."""
    order = np.lexsort((columns, owners))
    owners, columns = owners[order], columns[order]
    first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (columns[1:] != columns[:-1]))[: len(owners)])
    return owners[first], columns[first], np.diff(np.append(first, len(owners)))


def _runs(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some runs, and the run of each."""
    lengths = end - first
    run = np.repeat(np.arange(len(first)), lengths)
    return run, np.arange(len(run)) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


class ExampleIndex:
    """Labelled example vectors, by example and by term.

    ``weight`` is that of each term of ``vocabulary`` (sorted hashes).  The examples' terms lie one
    after the other in ``columns`` (places in the vocabulary) and ``counts``, and ``sizes`` says how
    many each example has.
    """

    def __init__(
        self, vocabulary: np.ndarray, weight: np.ndarray, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray,
        sizes: np.ndarray, columns: np.ndarray, counts: np.ndarray, neighbours: int = 15,
    ):
        self.vocabulary, self.weight, self.neighbours = vocabulary, weight, neighbours
        self.ids, self.labels, self.weights, self.sizes = ids, labels.astype(np.float64), weights, sizes
        self.columns, self.counts = columns.astype(np.int32), counts.astype(np.min_scalar_type(counts.max(initial=0)))
        self.curve = (0.0, 0.0)
        self._calibrate(*self._arrange())

    def __getstate__(self) -> dict:
        """What the index is made from; its lists are several times as large and made again where it arrives."""
        made = ("row_of", "matrix", "rows", "values", "blocks", "starts", "greatest", "term_blocks")
        return {k: v for k, v in self.__dict__.items() if k not in made}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._arrange()
        self.columns = self.counts = np.zeros(0, np.int32)  # the lists hold all of it

    def _arrange(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lists, and return the examples' vectors as (example, column, value)."""
        owners = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        columns, values = self.columns, self._unit(len(self.ids), owners, self.columns, self.counts)
        common = np.flatnonzero(np.bincount(columns, minlength=len(self.vocabulary)) > _COMMON * len(self.ids))
        #: For each term its column in the matrix of full lists, or -1.
        self.row_of = np.full(len(self.vocabulary), -1)
        self.row_of[common] = np.arange(len(common))
        self.matrix = np.zeros((len(self.ids), len(common)), np.float32)
        full = self.row_of[columns] >= 0
        self.matrix[owners[full], self.row_of[columns[full]]] = values[full]
        rest = np.flatnonzero(~full)
        rest = rest[np.argsort(columns[rest], kind="stable")]
        self.rows, self.values = owners[rest], values[rest]
        #: For each block of a list: its number, first place and greatest value; for each term, its first block.
        key = columns[rest].astype(np.int64) * (len(self.ids) // _BLOCK + 1) + self.rows // _BLOCK
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        self.blocks, self.starts = self.rows[first] // _BLOCK, np.append(first, len(key))
        self.greatest = np.maximum.reduceat(self.values, first) if len(first) else np.zeros(0)
        self.term_blocks = np.searchsorted(columns[rest][first], np.arange(len(self.vocabulary) + 1))
        return owners, columns, values

    def _unit(self, n: int, owners: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Values of the unit vectors of ``n`` texts from their term counts."""
        values = (1 + np.log(counts, dtype=np.float64)) * self.weight[columns]
        return values / np.sqrt(np.bincount(owners, values**2, n))[owners]

    def nearest_to_texts(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and cosines of the nearest examples of each text; terms that no example has are left out."""
        for at in range(0, len(texts), _BATCH):
            part = texts[at : at + _BATCH]
            owners, found = terms(part)
            columns = np.minimum(np.searchsorted(self.vocabulary, found), max(0, len(self.vocabulary) - 1))
            known = self.vocabulary[columns] == found if len(self.vocabulary) else np.zeros(len(found), bool)
            owners, columns, counts = counted(owners[known], columns[known])
            yield from self._nearest(len(part), owners, columns, self._unit(len(part), owners, columns, counts))

    def _nearest(
        self, n: int, owners: np.ndarray, columns: np.ndarray, values: np.ndarray, but: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples with a cosine above 0 of ``n`` vectors, ties by row, each without the example ``but``."""
        size = len(self.ids)
        if not size:
            return [(np.zeros(0, np.int64), np.zeros(0))] * n
        row = self.row_of[columns]
        common = np.zeros((n, self.matrix.shape[1]))
        common[owners[row >= 0], row[row >= 0]] = values[row >= 0]
        scores = (common.astype(np.float32) @ self.matrix.T).astype(np.float64)  # to about 1e-6; the nearest are worked out again
        if but is not None:
            scores[np.arange(n), but] = -2  # more than the rest of a unit vector can make up for
        last = max(0, size - self.neighbours)
        sure = np.partition(scores, last, axis=1)[:, last]

        owners, columns, values = owners[row < 0], columns[row < 0], values[row < 0]
        which, block = _runs(self.term_blocks[columns], self.term_blocks[columns + 1])
        n_blocks = -(-size // _BLOCK)
        cell = owners[which] * n_blocks + self.blocks[block]
        more = np.bincount(cell, values[which] * self.greatest[block], n * n_blocks).reshape(n, n_blocks)
        best = np.maximum.reduceat(scores, np.arange(0, size, _BLOCK), axis=1)
        open_ = (best + more >= sure[:, None] - _ROUGH).ravel()[cell]
        which, block = which[open_], block[open_]
        segment, place = _runs(self.starts[block], self.starts[block + 1])
        which = which[segment]
        rest = np.bincount(owners[which] * size + self.rows[place], values[which] * self.values[place], n * size).reshape(n, size)
        scores += rest

        least = np.maximum(np.partition(scores, last, axis=1)[:, last], 0) - _ROUGH
        out = []
        for i in range(n):
            rows = np.flatnonzero((scores[i] >= least[i]) & ((scores[i] > _ROUGH) | (rest[i] > 0)))
            cosines = (self.matrix[rows].astype(np.float64) @ common[i] + rest[i, rows]).round(9)
            keep = np.lexsort((rows, -cosines))[: self.neighbours]
            keep = keep[cosines[keep] > 0]
            out.append((rows[keep], cosines[keep]))
        return out

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic among the neighbours, each counted by its squared cosine; a little weight stands for no evidence."""
        w = cosines**2 * self.weights[rows]
        return float((w * self.labels[rows]).sum() / (w.sum() + 0.02))

    def score(self, vote: float) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-(a + b * vote))))

    def _calibrate(self, owners: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        """Weighted logistic regression of the labels on the votes of the other examples."""
        if not len(self.ids):
            self.curve = (-5.0, 0.0)
            return
        votes = []
        for at in range(0, len(self.ids), _BATCH):
            rows = np.arange(at, min(at + _BATCH, len(self.ids)))
            part = slice(*np.searchsorted(owners, [at, at + _BATCH]))
            votes += [self.vote(*x) for x in self._nearest(len(rows), owners[part] - at, columns[part], values[part], rows)]
        x = np.array(votes)
        x, c = np.stack([np.ones_like(x), x], 1), np.zeros(2)
        w = self.weights / self.weights.sum() * len(x)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
            slope = x.T @ (w * (self.labels - p)) - 0.1 * c
            c = c + np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
            c = np.clip(c, -20, 40)
        self.curve = (float(c[0]), float(c[1]))


def fit_toxicity_index(
    documents: DataFrame, labels: DataFrame, most_examples: int = 2000, most_bytes: int = 16 << 20, sure_evidence: float = 8.0,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> ExampleIndex:
    """Index labelled documents, about ``most_examples`` of each class, chosen by the hash of their id.

    The texts of a class have about ``most_bytes`` together, which bounds what reaches the
    driver and the executors for any corpus: fewer examples are taken where texts are long.  Votes are
    weighted so that the sample stands for the true shares of the classes.  A term's evidence is the
    logarithm of the likelihood ratio that it is found more often in toxic texts,
    times how pure it is; from ``sure_evidence`` on, which chance does not reach
    among a million terms, a term has the full weight.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    sizes = texts.select("id", F.octet_length("text").alias("bytes")).join(marks, "id").groupBy("toxic")
    rate = {r.toxic: min(1.0, most_examples / r.n, most_bytes / max(r.bytes, 1)) for r in sizes.agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.when(F.col("toxic") == 1, rate.get(1, 1.0)).otherwise(rate.get(0, 1.0))
    chosen = F.broadcast(marks.where(draw < share))  # about 2 * most_examples rows
    sample = texts.join(chosen, "id").select(F.col("id").cast("long"), F.xxhash64("text").alias("text_hash"), "toxic", "text")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch.column(n) for n in ("id", "text_hash", "toxic")}
            data = []
            for _, part in slices(batch):
                owners, hashes, counts = counted(*terms(part))
                cuts = np.searchsorted(owners, np.arange(len(part) + 1))
                data += [(hashes[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes()) for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch(columns | {n: pa.array([d[i] for d in data], pa.binary()) for i, n in enumerate(("terms", "counts"))})

    rows = sorted(sample.mapInArrow(found, "id long, text_hash long, toxic int, terms binary, counts binary").collect())
    return indexed(rows, rate, sure_evidence)


def indexed(rows: list, rate: dict[int, float], sure_evidence: float) -> ExampleIndex:
    """The index of examples given as (id, text_hash, toxic, terms, counts), which are that ``rate`` of their class."""
    ids, text_hash, toxic = (np.array([r[i] for r in rows], np.int64) for i in range(3))
    sizes = np.array([len(r[4]) // 4 for r in rows], np.int64)
    vocabulary, columns = np.unique(np.frombuffer(b"".join(r[3] for r in rows), np.uint64), return_inverse=True)
    counts = np.frombuffer(b"".join(r[4] for r in rows), np.int32)

    once = np.zeros(len(ids), bool)  # copies of a text are no further evidence
    once[np.unique(np.stack([text_hash, toxic]), axis=1, return_index=True)[1]] = True
    counts_once, label = np.repeat(once, sizes), np.repeat(toxic, sizes)
    n1, n0 = (np.bincount(columns[counts_once & (label == y)], minlength=len(vocabulary)) for y in (1, 0))
    weight = np.log(1 + once.sum() / (n1 + n0)) * (_PLAIN + _evidence(n1, n0, toxic[once].mean() if len(ids) else 0.0, sure_evidence))
    rates = np.array([1 / rate[y] for y in toxic.tolist()])
    return ExampleIndex(vocabulary, weight, ids, toxic, rates, sizes, columns, counts)


def _evidence(n1: np.ndarray, n0: np.ndarray, share: float, sure: float) -> np.ndarray:
    """From 0 to 1, how surely terms in ``n1`` toxic and ``n0`` other texts speak for the label, which ``share`` of the texts have."""
    if not 0 < share < 1:
        return np.zeros(len(n1))
    both = n1 + n0
    likelihood = n1 * np.log(np.maximum(n1, 1) / (both * share)) + n0 * np.log(np.maximum(n0, 1) / (both * (1 - share)))
    purity = np.maximum(0, (n1 / both - share) / (1 - share))
    return np.clip(likelihood * purity / sure, 0, 1) ** 2


def score_toxicity(documents: DataFrame, index: ExampleIndex, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (``doc_id`` by default), ``score`` (0 to 1) and ``evidence``.

    Whole texts are read.  ``evidence`` lists the neighbours that voted, nearest
    first, as (example, cosine, toxic).  A null or empty text, and any text that
    shares no term with an example, has no neighbours and the score that such
    examples call for.
    """
    keep = keep or ["doc_id"]
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for row, texts in slices(pa.record_batch({"text": batch.column("_text")})):
                near = list(index.nearest_to_texts(texts))
                rows, cosines = (np.concatenate(x) for x in zip(*near))
                ends = pa.array(np.cumsum([0, *(len(r) for r, _ in near)]), pa.int32())
                evidence = pa.StructArray.from_arrays(
                    [pa.array(index.ids[rows]), pa.array(cosines), pa.array(index.labels[rows].astype(np.int32))], ["example", "cosine", "toxic"]
                )
                part = batch.slice(row, len(texts))
                yield pa.record_batch({n: part.column(n) for n in part.schema.names if n != "_text"} | {
                    "score": pa.array([index.score(index.vote(*x)) for x in near], pa.float64()), "evidence": pa.ListArray.from_arrays(ends, evidence),
                })

    found = T.StructType.fromDDL("score double, evidence array<struct<example: bigint, cosine: double, toxic: int>>")
    schema = T.StructType([*(documents.schema[c] for c in keep), *found])
    return documents.select(*keep, F.col(text_column).alias("_text")).mapInArrow(scored, schema)


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scores = score_toxicity(documents, fit_toxicity_index(documents, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
