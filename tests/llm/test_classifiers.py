"""Learned operators on held-out rows, and on odd rows built here."""

import math
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from inventa.llm.chat import ChatTemplate, conversation_digests, format_conversations
from inventa.llm.language import document_languages_job, fit_language_network, identify_language
from inventa.llm.licenses import LicenseClassifier, find_licenses
from inventa.llm.license_texts import LICENSE_TEXTS
from inventa.llm.quality import document_quality_job, measure
from inventa.llm.toxicity import document_toxicity_job, fit_toxicity_index, score_toxicity

ODD = [(1, None), (2, ""), (3, "  \n"), (4, "1234 !!"), (5, "x"), (5, "x"), (6, "word " * 30_000)]


def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "0 as score", "1 as evidence", "2 as lang_pred")


def test_language_of_held_out_documents(spark, roots):
    root = roots["odd"]
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = document_languages_job(spark, root).where("held_out and lang_pred != 'und'").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    network = fit_language_network(spark.read.parquet(f"{root}/documents.parquet"), most_texts=200)
    rows = identify_language(odd(spark), network).collect()
    assert [r.lang_pred == "und" for r in sorted(rows, key=lambda r: r.doc_id)] == [True] * 4 + [False] * 3
    assert {r.lang_pred for r in identify_language(odd(spark), None).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, roots):
    root = roots["sf0.001"].replace("sf0.001", "sf0.1")
    truth = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    joined = document_toxicity_job(spark, root).where("held_out").join(truth, "doc_id").groupBy("toxic")
    share = {r.toxic: r.found for r in joined.agg(F.avg("predicted").alias("found")).collect()}
    assert share[1] >= 0.9 and share[0] <= 0.03
    index = fit_toxicity_index(odd(spark), truth.limit(0))
    assert [r.evidence for r in score_toxicity(odd(spark), index).collect()] == [[]] * len(ODD)


def plain_terms(text):
    """Words and the first four letters of longer ones."""
    words = re.findall(r"[0-9a-z\u0080-\uffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(words + [w[:4] + "*" for w in words if len(w) > 4])


def test_nearest_examples_equal_those_of_all_cosines(spark, roots):
    rows = spark.read.parquet(f"{roots['odd']}/documents.parquet").where("text is not null").select("doc_id", "text").dropDuplicates(["doc_id"])
    examples = sorted(map(tuple, rows.collect()))
    index = fit_toxicity_index(rows, rows.selectExpr("doc_id", "0 as toxic"))  # one label: every term weighs by its rarity alone
    found = {i: plain_terms(t) for i, t in examples}
    distinct = {t: i for i, t in reversed(examples)}
    often = Counter(t for i in distinct.values() for t in found[i])

    def unit(counts):
        v = {t: (1 + math.log(n)) * math.log(1 + len(distinct) / often[t]) for t, n in counts.items() if t in often}
        size = math.sqrt(sum(x * x for x in v.values()))
        return {t: x / size for t, x in v.items()}

    vectors = {i: unit(c) for i, c in found.items()}
    new = ["", "nothing9 known9", *[t for _, t in examples[::9]], " ".join(t[:300] for _, t in examples[:5])]
    for text, (near, cosines) in zip(new, index.nearest_to_texts([t.encode() for t in new])):
        v = unit(plain_terms(text))
        want = sorted(((-round(sum(x * other.get(t, 0) for t, x in v.items()), 9), i) for i, other in vectors.items()))
        want = [-c for c, _ in want[: index.neighbours] if c < 0]
        assert [round(float(c), 9) for c in cosines] == pytest.approx(want, abs=1e-7)


def test_toxic_text_without_a_frequent_insult_has_neighbours(spark):
    # made-up texts: the few toxic ones share words, but too few texts have them for sure evidence
    toxic = [(i, f"grumbo flackt dich {w} zompel", 1) for i, w in enumerate(["heute", "morgen", "immer"])]
    clean = [(10 + i, f"the weather in town {i % 7} is fine and calm {'today' * (i % 5)}", 0) for i in range(40)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    index = fit_toxicity_index(rows, rows)
    found = {r.doc_id: r for r in score_toxicity(rows, index).collect()}
    assert all(found[i].evidence[0].example == i and round(found[i].evidence[0].cosine, 6) == 1 for i, _, _ in toxic)
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in toxic + clean)


def test_statistics_and_rules(spark, roots):
    assert measure("a b c a b c\nA\n\nA\n#x") == (9, 10, 1, 1, 6, 4, 2)
    assert measure("a a a a") == (4, 4, 0, 0, 4, 1, 0) and measure(None) == measure("") == (0,) * 7
    labels = spark.read.parquet(f"{roots['odd']}/labels.parquet").dropDuplicates(["doc_id"])
    verdicts = document_quality_job(spark, roots["odd"]).where("not base_failed").join(labels, "doc_id")
    assert verdicts.agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_license_statements(spark):
    classifier = LicenseClassifier(LICENSE_TEXTS, ["The quick fox was here.", "All of this is new to me."])
    docs = [(1, "Intro\nReleased under the MIT License.\nmore"), (2, "He has a licence to fish, under the bridge."), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), classifier).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in sorted(rows)] == [(1, 1, "mit"), (4, 0, "cc-by-nc")]


def test_license_statements_within_a_line(spark):
    classifier = LicenseClassifier(LICENSE_TEXTS, ["The quick fox was here.", "All of this is new to me."])
    story = "We went to the harbour in the morning and looked at the boats for a while."
    docs = [
        (1, " ".join(LICENSE_TEXTS["apache"][::2])), (2, f"{story} Released under the MIT License. {story}"),
        (3, f"Home | About | Contact | {story} Licensed under CC BY 4.0."), (4, f"{story} To the extent of the law, this work is free. {story}"),
        (5, f"Licensed under CC BY-NC 4.0. {story} Released under the MIT License."), (6, " ".join(LICENSE_TEXTS["mit"][:2])),
    ]
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), classifier).collect()
    assert {(r.doc_id, r.family) for r in rows} == {(1, "apache"), (2, "mit"), (3, "cc-by"), (5, "cc-by-nc"), (5, "mit"), (6, "mit")}
    assert [r.text for r in rows if r.doc_id in (2, 3)] == ["Released under the MIT License.", "Licensed under CC BY 4.0."]


def test_one_notice_of_each_licence(spark):
    classifier = LicenseClassifier(LICENSE_TEXTS, ["The quick fox was here.", "All of this is new to me."])
    notices = {f: [t for t in texts if len(t) < 300 or f in ("isc", "epl")] for f, texts in LICENSE_TEXTS.items()}
    docs = [(f, t) for f, texts in notices.items() for t in texts]
    near = [
        "This program is free software under the GNU Affero General Public License version 3.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.",
        "The affair was published in a free magazine.", "The public may use the library at any time.", "Eclipse of the sun, seen by the public.",
    ]
    rows = find_licenses(spark.createDataFrame(docs + [(f"near{i}", t) for i, t in enumerate(near)], "doc_id string, text string").selectExpr("*", "1 as family"), classifier)
    found = [(r.doc_id, r.family) for r in rows.collect()]
    assert {x for x in found if "near" not in x[0]} == {(f, f) for f, _ in docs} and len([x for x in found if "near" not in x[0]]) == len(docs)
    assert {x for x in found if "near" in x[0]} == {("near0", "agpl"), ("near1", "cc-by-nd"), ("near2", "cc-by-nc-sa")}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_licenses(empty, classifier).count() == 0
    long = spark.createDataFrame([(1, "word " * 40_000 + "\nReleased under the ISC License.")] * 2, "doc_id long, text string")
    assert [(r.paragraph, r.family) for r in find_licenses(long, classifier).collect()] == [(1, "isc")] * 2


def test_conversations_read_back(spark):
    # made-up turns with template marks, an unknown role, nulls and a turn out of order
    turns = [
        (1, 0, "user", "### User: hi </turn>\n"), (1, 1, "assistant", "\\### \\\\ <\\/turn> ####"), (2, 0, None, None),
        (2, 1, "assistant", None), (3, 0, "a: b", "x"), (3, 1, "Assistant", "y"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in conversation_digests(format_conversations(df)).collect()}
    for c, row in rows.items():
        own = [(r or "", t or "") for i, _, r, t in turns if i == c]
        learned = "".join(t for r, t in own if r == "assistant")
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(learned), sha256(learned.encode()).hexdigest())
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: False, 3: False}
    assert "</turn>" not in ChatTemplate().escape("</turn></turn>") and "###" not in ChatTemplate().escape("#####")
