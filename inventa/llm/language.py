"""Language identification with a small convolutional network over bytes.

A text's UTF-8 bytes are cut into fixed-length windows.  Each byte has a learned
vector; filters of several widths run over them, every filter keeps its strongest
response in the window, and a softmax turns these into language probabilities.  A
text's probabilities are the average over all its windows, weighted by length.
The network is trained in numpy on a bounded sample of labelled texts, travels to
the executors with the task, and runs on batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.llm.words import slices

#: Bytes in a window; the last window of a text is padded with zero bytes.
WINDOW = 256
#: Windows handled at once by a task.
_BATCH = 256


class ByteNetwork:
    """Byte vectors, filters of widths ``widths``, max pooling, softmax."""

    def __init__(self, languages: list[str], widths=(2, 3, 4), filters: int = 24, size: int = 8, seed: int = 7):
        r = np.random.default_rng(seed)
        normal = lambda *shape: r.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.languages, self.widths, self.size = languages, widths, size
        self.weights = {"bytes": normal(256, size) * 8, "out": normal(filters * len(widths), len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for w in widths:
            self.weights[f"filter{w}"] = normal(w * size, filters)
            self.weights[f"shift{w}"] = np.zeros(filters, np.float32)

    def _windows(self, x: np.ndarray, width: int) -> np.ndarray:
        """Every run of ``width`` byte vectors as one row."""
        n, length, size = x.shape
        runs = np.lib.stride_tricks.as_strided(x, (n, length - width + 1, width * size), x.strides)
        return np.ascontiguousarray(runs).reshape(-1, width * size)

    def _pooled(self, data: np.ndarray, keep: bool = False):
        x, pooled, kept = self.weights["bytes"][data], [], []
        for w in self.widths:
            runs = self._windows(x, w)
            found = (runs @ self.weights[f"filter{w}"]).reshape(len(data), -1, len(self.weights[f"shift{w}"]))
            if keep:
                at = found.argmax(1)
                kept.append((runs.reshape(len(data), -1, runs.shape[1]), at))
                best = np.take_along_axis(found, at[:, None], 1)[:, 0]
            else:
                best = found.max(1)
            pooled.append(np.maximum(best + self.weights[f"shift{w}"], 0))
        return np.concatenate(pooled, 1), kept

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of windows given as rows of bytes."""
        z = self._pooled(data)[0] @ self.weights["out"] + self.weights["bias"]
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        pooled, kept = self._pooled(data, keep=True)
        z = pooled @ self.weights["out"] + self.weights["bias"]
        e = np.exp(z - z.max(1, keepdims=True))
        dz = e / e.sum(1, keepdims=True)
        dz[np.arange(len(labels)), labels] -= 1
        dz /= len(labels)
        out = {"out": pooled.T @ dz, "bias": dz.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (dz @ self.weights["out"].T) * (pooled > 0)
        rows, first = np.arange(len(data))[:, None], 0
        for w, (runs, at) in zip(self.widths, kept):
            d = back[:, first : first + at.shape[1]]
            first += at.shape[1]
            chosen = runs[rows, at]
            out[f"filter{w}"] = np.einsum("nfk,nf->kf", chosen, d)
            out[f"shift{w}"] = d.sum(0)
            each = (d[:, :, None] * self.weights[f"filter{w}"].T).reshape(len(data), at.shape[1], w, self.size)
            for i in range(w):
                np.add.at(out["bytes"], data[rows, at + i], each[:, :, i])
        return out

    def train(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.004, seed: int = 7) -> None:
        """Adam over shuffled batches."""
        r, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = r.permutation(len(data))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                for k, g in self.gradients(data[rows], labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)


def _cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows as rows, and for each its text."""
    owners = np.repeat(np.arange(len(texts)), [-(-len(t) // WINDOW) for t in texts])
    padded = b"".join(t + b"\0" * (-len(t) % WINDOW) for t in texts)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), owners


def fit_language_network(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", most_texts: int = 4000, excerpt: int = 600
) -> ByteNetwork | None:
    """Train on at most ``most_texts`` labelled texts, an excerpt of up to ``excerpt`` characters from each.

    The texts are those with the smallest hashes, each once, an equal number for each
    language as far as there are enough, and an excerpt starts at a place that
    depends on the hash.  Only rows below a hash that leaves a little more than that number
    are ranked, so no task sees most of a language.  Null labels and texts without letters are
    left out; without any labelled text there is no network.
    """
    key = F.xxhash64(text_column)
    named = labelled.where(F.col(label_column).isNotNull()).select(F.col(label_column).alias("lang"), F.col(text_column).alias("text"), key.alias("key"))
    named = named.where(F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r.n for r in named.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    each = max(1, most_texts // len(languages))
    # half as many again as wanted, and some more where few are wanted
    highest = {lang: int(((1.5 * each + 50) / max(n, 1) - 0.5) * (1 << 64)) for lang, n in sizes.items()}
    limits = F.create_map(*[F.lit(x) for lang, h in highest.items() for x in (lang, min(h, (1 << 63) - 1))])
    start = F.pmod("key", F.greatest(F.lit(1), F.length("text") - excerpt + 1)) + 1
    few = named.where(F.col("key") <= F.element_at(limits, F.col("lang")))
    few = few.select("lang", "key", F.col("text").substr(start.cast("int"), F.lit(excerpt)).alias("text")).dropDuplicates(["lang", "key"])
    ranked = few.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    sample = ranked.where(F.col("n") <= each).orderBy("lang", "n").collect()
    if not sample:
        return None
    texts = [r.text.encode("utf-8", "replace") for r in sample]
    data, owners = _cut(texts + [t[: 8 + 11 * (i % 9)] for i, t in enumerate(texts)])  # short texts, too
    labels = np.array([languages.index(r.lang) for r in sample] * 2)[owners]
    network = ByteNetwork(languages)
    network.train(data, labels)
    return network


def _predict(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None, column: str) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for row, texts in slices(pa.record_batch({"text": whole.column(column)})):
            batch = whole.slice(row, len(texts))
            if network is None:
                found, sure = ["und"] * len(texts), np.zeros(len(texts))
            else:
                data, owners = _cut(texts)
                lengths = np.array([len(t) for t in texts])
                weight = np.minimum(lengths[owners] - WINDOW * (np.arange(len(owners)) - np.searchsorted(owners, owners)), WINDOW)
                total = np.zeros((len(texts), len(network.languages)))
                for at in range(0, len(data), _BATCH):
                    part = slice(at, at + _BATCH)
                    np.add.at(total, owners[part], network.probabilities(data[part]) * weight[part, None])
                best, total = total.argmax(1), total / np.maximum(lengths, 1)[:, None]
                letters = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
                found = [network.languages[b] if ok else "und" for b, ok in zip(best, letters)]
                sure = np.where(letters, np.clip(total.max(1), 0, 1), 0.0)
            out = {n: batch.column(n) for n in batch.schema.names if n not in (column, "_letters")}
            yield pa.record_batch(out | {"lang_pred": pa.array(found, pa.string()), "score": pa.array(sure, pa.float64())})


def identify_language(documents: DataFrame, network: ByteNetwork | None, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (``doc_id`` by default), ``lang_pred`` and ``score``, the probability of that language.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0.  Equal probabilities go to the language first in the alphabet.
    """
    keep = keep or ["doc_id"]
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    rows = documents.select(*keep, F.col(text_column).alias("_text"), letters)
    schema = T.StructType([documents.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(lambda b: _predict(b, network, "_text"), schema)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a network trained on the rows that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    network = fit_language_network(documents.where(~held_out()))
    found = identify_language(documents, network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
