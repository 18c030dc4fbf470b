"""Licence statements in documents, found by a trained paragraph classifier.

A logistic regression over sparse word n-grams sorts paragraphs (lines) into licence
families or ``unknown``.  It learns from fragments of published licence wording, and
for ``unknown`` from paragraphs of the corpus and from licence words out of order.
Its probabilities are calibrated on fragments that it was not fitted on.  A prediction
counts once the paragraph's wording is also found in a template of that family; if
another family's template holds more of it, as with licences that differ in a word, it is that family's.  Where
a notice shares its line with other text, the stretches that follow a template are
classified and confirmed each on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.llm.license_texts import LICENSE_TEXTS

_WORD = re.compile(r"[^\W_]+")
_COVERED = 0.6
#: Words of a template in a stretch that are enough if the template is longer.
_LONG = 12
#: Words within a stretch, such as a name or a version, that its template need not have.
_GAP = 2


def _grams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


class LicenseClassifier:
    """Softmax over families with ``unknown`` as class 0."""

    def __init__(self, templates: dict[str, list[str]], background: list[str], seed: int = 7):
        self.families = ["unknown", *sorted(templates)]
        self.templates = {f: [_grams(_WORD.findall(t.lower())) for t in texts] for f, texts in templates.items()}
        every = sorted(set().union(*(g for texts in self.templates.values() for g in texts)))
        self.column = {g: i for i, g in enumerate(every)}
        self.holders: dict[str, list[tuple[str, int]]] = {}
        for f, texts in self.templates.items():
            for i, grams in enumerate(texts):
                for g in grams:
                    if g.count(" ") == 1:
                        self.holders.setdefault(g, []).append((f, i))
        self.weights = np.zeros((len(every) + 2, len(self.families)))
        self.heat = 1.0
        r = np.random.default_rng(seed)
        samples: list[tuple[list[str], int]] = []
        for text in background:
            words = _WORD.findall(text.lower())
            if max((self.covered(words, f) for f in templates), default=0) < _COVERED:
                samples.append((words, 0))
        for family, texts in sorted(templates.items()):
            for text in texts:
                words = _WORD.findall(text.lower())
                for i in range(60):
                    size = len(words) if i < 20 else int(r.integers(min(6, len(words)), len(words) + 1))
                    start = int(r.integers(0, len(words) - size + 1))
                    part = words[start : start + size]
                    samples.append((part, self.families.index(family)) if i % 3 else ([*r.permutation(part)], 0))
        order = r.permutation(len(samples))
        x = np.array([self.row(samples[i][0]) for i in order])
        y = np.array([samples[i][1] for i in order])
        cut = len(order) * 4 // 5
        self._fit(x[:cut], y[:cut])
        heats = np.geomspace(0.25, 4, 17)
        z = x[cut:] @ self.weights
        loss = [-np.log(_softmax(z / t)[np.arange(len(z)), y[cut:]] + 1e-12).mean() for t in heats]
        self.heat = float(heats[int(np.argmin(loss))])

    def row(self, words: list[str]) -> np.ndarray:
        """Known n-grams, the share of unknown ones, and a constant."""
        grams = _grams(words)
        out = np.zeros(len(self.column) + 2)
        at = [self.column[g] for g in grams if g in self.column]
        out[at] = 1 / max(1, len(grams)) ** 0.5
        out[-2:] = 1 - len(at) / max(1, len(grams)), 1
        return out

    def _fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 4.0) -> None:
        truth = np.eye(len(self.families))[y]
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            speed = 0.9 * speed - rate * 0.1 * (x.T @ (_softmax(x @ self.weights) - truth) / len(x) + 1e-5 * self.weights)
            self.weights += speed

    def covered(self, words: list[str], family: str) -> float:
        """Largest share of the paragraph's n-grams that one template of the family holds."""
        grams = _grams(words)
        return max(len(grams & t) for t in self.templates[family]) / max(1, len(grams))

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, its probability, and the share of the wording found in a template."""
        words = _WORD.findall(paragraph.lower())
        if sum(b in self.column for b in map(" ".join, zip(words, words[1:]))) < 2:
            return "unknown", 1.0, 0.0  # no licence wording: two words in sequence at two places at least
        p = _softmax(self.row(words)[None] @ self.weights / self.heat)[0]
        if not p.argmax():
            return "unknown", float(p[0]), 0.0
        covered, sure, family = max((self.covered(words, f), float(x), f) for f, x in zip(self.families[1:], p[1:]))
        return (family, sure, covered) if covered >= _COVERED else ("unknown", float(p[0]), covered)

    def stretches(self, words: list[str]) -> list[tuple[int, int, str, float, float]]:
        """Stretches of words that follow a template: first word, end, family, probability, share covered; none overlap."""
        places: dict[tuple[str, int], list[int]] = {}
        for at, pair in enumerate(map(" ".join, zip(words, words[1:]))):
            for template in self.holders.get(pair, ()):
                places.setdefault(template, []).append(at)
        found = []
        for (family, i), starts in places.items():
            cuts = [0, *(k for k in range(1, len(starts)) if starts[k] - starts[k - 1] > _GAP + 2), len(starts)]
            for a, b in zip(cuts, cuts[1:]):
                first, end, template = starts[a], starts[b - 1] + 2, self.templates[family][i]
                if b - a < 3 or (b - a < _LONG and len(_grams(words[first:end]) & template) < _COVERED * len(template)):
                    continue
                kind, p, covered = self.classify(" ".join(words[first:end]))
                if kind == family:
                    found.append((first, end, family, p, covered))
        kept: list[tuple[int, int, str, float, float]] = []
        for x in sorted(found, key=lambda x: ((x[0] - x[1]) * x[4], x)):
            if all(x[1] <= k[0] or x[0] >= k[1] for k in kept):
                kept.append(x)
        return sorted(kept)

    def statements(self, line: str) -> list[tuple[str, float, float, str]]:
        """Family, probability, share covered and text of each statement in a line; the line itself if it is all one."""
        family, p, covered = self.classify(line)
        spots = [m.start() for m in _WORD.finditer(line)] + [len(line)]
        found = self.stretches([w.lower() for w in _WORD.findall(line)])
        if family != "unknown" and all(x[2] == family for x in found):
            return [(family, p, covered, line)]
        return [(f, p, c, line[spots[first] : spots[end]].strip()) for first, end, f, p, c in found]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_license_classifier(documents: DataFrame, text_column: str = "text", most_texts: int = 1000, lines: int = 3, most_letters: int = 400) -> LicenseClassifier:
    """Train against a background of ordinary text.

    That is the first ``lines`` lines of about ``most_texts`` documents, chosen by hash, of each at
    most ``most_letters`` characters.  Only the training is bounded so; documents are searched whole.
    """
    text = F.col(text_column)
    share = min(1.0, most_texts / max(1, documents.count()))
    chosen = documents.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30))))
    first = chosen.select(F.explode(F.slice(F.split(text, "\n"), 1, lines)).alias("line")).select(F.substring("line", 1, most_letters)).distinct()
    return LicenseClassifier(LICENSE_TEXTS, sorted(r[0] for r in first.collect()))


def find_licenses(documents: DataFrame, classifier: LicenseClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence statement: ``doc_id, paragraph, family, probability, covered, text``.

    ``paragraph`` is the line's number from 0, and ``text`` the line or the part of it
    that makes the statement.  Whole texts are read; null and empty
    ones have no statement; repeated rows report theirs each; an empty table gives no rows;
    other columns are ignored.  Of families that fit equally well the likelier counts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    kinds = [("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("covered", pa.float64()), ("text", pa.string())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column("text")):
                for n, line in enumerate((text.as_py() or "").split("\n")):
                    for statement in shared.value.statements(line):
                        owners.append(i)
                        rows.append((n, *statement))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            out = {"doc_id": batch.column("doc_id").take(pa.array(owners, pa.int64()))}
            yield pa.record_batch(out | {n: pa.array(c, t) for (n, t), c in zip(kinds, columns)})

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {kind}, paragraph int, family string, probability double, covered double, text string")


def document_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement of the documents."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return find_licenses(documents, fit_license_classifier(documents))
