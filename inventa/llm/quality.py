"""Quality filtering by a learned decision list.

Sequential covering learns the rules from the statistics of labelled texts.  One
rule at a time is grown, threshold by threshold, towards texts of low quality, then
pruned on texts it was not grown on; what it covers is set aside and the next rule
is grown on the rest.  The rules stay readable and are emitted in order as one Spark
conditional expression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words"]
#: What rules may test, as Spark expressions over the statistics.
MEASURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_words": "n_upper_words / greatest(n_words, 1)",
}
_BLANKS = " \t\n\x0b\x0c\r"


def measure(text: str | None) -> tuple[int, ...]:
    """The statistics of a whole text; words are runs without ASCII white space."""
    if not text:
        return (0,) * len(STATISTICS)
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    runs, repeated = list(zip(words, words[1:], words[2:])), 0
    if len(set(runs)) < len(runs):
        counts, until = Counter(runs), 0
        for i, run in enumerate(runs):
            if counts[run] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    return (
        len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)), repeated, len(lines), sum(map(bytes.isupper, words)),
    )


def text_statistics(documents: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns and the statistics of each whole text; all 0 for a null text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py()) for t in batch.column("_text")]
            out = {n: batch.column(n) for n in batch.schema.names if n != "_text"}
            yield pa.record_batch(out | {n: pa.array(c, pa.int64()) for n, c in zip(STATISTICS, zip(*rows) if rows else [[]] * len(STATISTICS))})

    schema = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep] + [f"{n} long" for n in STATISTICS])
    return documents.select(*keep, F.col(text_column).alias("_text")).mapInArrow(measured, schema)


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold`` or, if not ``above``, ``measure < threshold``."""

    measure: str
    above: bool
    threshold: float

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] >= self.threshold) == self.above

    def __str__(self) -> str:
        return f"({MEASURES[self.measure]}) {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.covers(values) for c in rule])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of highest information gain until only texts of low quality are covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < 4 and (~bad & inside).any() and (bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        best = (1e-9, None)
        for name, column in values.items():
            x, y = column[inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, hits = x[order], np.cumsum(y[order])
            cuts = np.flatnonzero(x[1:] > x[:-1]) + 1
            for above in (False, True):
                covered = len(x) - cuts if above else cuts
                found = p - hits[cuts - 1] if above else hits[cuts - 1]
                gain = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / covered) - np.log2(p / n)), 0)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((x[at - 1] + x[at]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].covers(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, least: int = 5, most_rules: int = 12, seed: int = 7) -> list[Rule]:
    """Ordered rules for low quality, each right for at least ``precision`` of the ``least`` or more texts it covers first."""
    rules: list[Rule] = []
    r = np.random.default_rng(seed)
    while len(rules) < most_rules and bad.sum() >= least:
        growing = r.random(len(bad)) < 2 / 3
        rule = _grow({k: v[growing] for k, v in values.items()}, bad[growing])
        held = {k: v[~growing] for k, v in values.items()}

        def worth(rule: Rule) -> float:
            inside = _covers(rule, held)
            right = (bad[~growing] & inside).sum()
            return (2 * right - inside.sum()) / (inside.sum() + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        if not rule:
            break
        inside = _covers(rule, values)
        if inside.sum() < least or bad[inside].mean() < precision:
            break
        rules.append(rule)
        values, bad = {k: v[~inside] for k, v in values.items()}, bad[~inside]
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """True where a text is kept: no rule covers it."""
    if not rules:
        return F.lit(True)
    return F.expr("CASE " + " ".join(f"WHEN {' AND '.join(map(str, r))} THEN false" for r in rules) + " ELSE true END")


def fit_quality_rules(documents: DataFrame, labels: DataFrame, most_examples: int = 20_000, id_column: str = "doc_id", label_column: str = "quality") -> list[Rule]:
    """Learn from about ``most_examples`` labelled documents at most, chosen by the hash of their id."""
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).where("good in (0, 1)")
    share = min(1.0, most_examples / max(1, marks.count()))
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    rows = documents.select(F.col(id_column).alias("id"), "text").where("text is not null").join(chosen, "id")
    sample = text_statistics(rows, ["id", "good"]).selectExpr("id", "good", *[f"{e} as {n}" for n, e in MEASURES.items()]).orderBy("id").toPandas()
    return learn_rules({n: sample[n].to_numpy(float) for n in MEASURES}, sample["good"].to_numpy() == 0)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, the fixed base rule, and the verdict of rules learned from the labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    rules = fit_quality_rules(documents, spark.read.parquet(f"{root}/labels.parquet"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return text_statistics(documents, ["doc_id"]).select(
        "doc_id", *STATISTICS[:5], failed.alias("base_failed"), (~failed & rules_expression(rules)).alias("kept")
    )
