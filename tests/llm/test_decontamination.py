import re

import pytest
from pyspark.sql import functions as F

from inventa.llm.decontamination import benchmark_hits_job, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, window):
    out = {}
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            p = words(item)
            size = min(window, len(p))
            for a in range(len(p) - size + 1) if size else ():
                for i in range(len(w) - size + 1):
                    if w[i : i + size] == p[a : a + size]:
                        hit.update(range(i, i + size))
                        found.add(str(item_id))
        out[doc_id] = (len(w), sorted(hit), sorted(found))
    return out


# made-up texts: overlapping windows, an item of two words, repeated items, blanks and nulls
ITEMS = [
    (1, "one two three four five six"), (2, "Nine, ten!"), (3, "two three four five"), (4, ""), (5, None),
    (1, "one two three four five six"), (2, "four five six y"), (10, "ONE two THREE four; five six"), (11, "äpfel über ñandú wort ende"), (12, "a a a a a a"),
]
DOCS = [
    (1, "x one two three four five six y nine ten"), (2, "nine"), (3, None), (4, ""), (5, "ten nine ten nine ten"),
    (6, "one two three"), (7, "four five six"), (8, "Äpfel äpfel über ñandú wort ende " * 40), (9, "a " * 700),
    (10, "filler " * 600 + "two-three-four-five " + "filler " * 300),
]


@pytest.mark.parametrize("block_chars", [10_000, 30])
def test_same_as_brute_force(spark, block_chars):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("item_id", F.lit(0)).repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(docs, items, window=4, block_chars=block_chars).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in rows} == brute_force(DOCS, ITEMS, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:2] * 2, "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in find_benchmark_passages(docs, items).orderBy("doc_id").collect()] == [10, 10, 1, 1]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0


def test_job_over_the_tables(spark, roots):
    root = roots["sf0.001"]
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    joined = {d: " " + " ".join(words(t)) + " " for d, t in docs}
    grams = {i: {" ".join(w[a : a + 10]) for a in range(max(1, len(w) - 9))} for i, w in ((i, words(t)) for i, t in items) if w}
    expected = {d: sum(any(f" {g} " in t for g in gs) for gs in grams.values()) for d, t in joined.items()}
    rows = benchmark_hits_job(spark, root).collect()
    assert {r.doc_id: r.n_items for r in rows} == expected
    assert any(expected.values())
