"""Verdicts on URLs: parsing, rules, reputation, and outcomes taken from documents."""

import re

import pytest
from pyspark.sql import functions as F

from inventa.llm.hosts import RULES, SECOND_LEVELS, host_reputation, judge_urls, judged_pages_job, page_outcomes, registered_domain


def test_hosts_and_rules(spark):
    bad, good = [f"http://Bad.example.org/{i}" for i in range(40)], [f"https://good.example.org/p{i}?q" for i in range(200)]
    rows = [(i, u, 0.0 if u in bad else 1.0) for i, u in enumerate(bad + good)]
    rows += [(900, "http://new.bad.com/fr/x#y", None), (901, None, None), (902, "no address", None), (903, "x://a.bad.com", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, good double").selectExpr("*", "1 as host", "2 as path", "3 as verdict")
    out = {r.page_id: r for r in judge_urls(df, [("block", "com", "/"), ("allow", "bad.com", "/fr/")]).collect()}
    assert len(out) == len(rows)
    assert {out[i].verdict for i in range(40)} == {"block"} and {out[i].verdict for i in range(40, 240)} == {"allow"}
    assert (out[900].rule, out[900].verdict, out[900].path) == ("bad.com/fr/", "allow", "/fr/x")
    assert (out[901].host, out[902].host, out[903].host, out[903].path, out[903].rule) == ("", "", "a.bad.com", "", None)
    assert judge_urls(df.limit(0), RULES).count() == 0


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(d + p), d + p, v) for v, d, p in RULES if (host == d or host.endswith("." + d)) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_every_page_is_parsed_and_ruled_as_by_hand(spark, roots):
    for root in roots.values():
        pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()
        found = judged_pages_job(spark, root).collect()
        assert len(found) == len(pages)
        want = {(p.page_id, *plain_verdict(p.url)) for p in pages}
        assert {(r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found} == want


def test_posterior_shrinks_towards_the_domain(spark):
    rows = [(f"http://a.big.org/{i}", 0.0) for i in range(300)] + [("http://b.big.org/", 1.0), ("http://b.good.com/", 1.0)]
    rows += [(f"http://a.good.com/{i}", 1.0) for i in range(300)] + [("http://unseen.big.org/", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "url string, good double")).collect()}
    assert found["a.big.org"].mean < 0.02 and found["a.good.com"].mean > 0.98
    assert found["a.big.org"].mean < found["unseen.big.org"].mean < found["b.big.org"].mean < found["b.good.com"].mean
    width = {h: r.high - r.low for h, r in found.items()}
    assert width["a.big.org"] < width["unseen.big.org"] and all(r.low <= r.mean <= r.high for r in found.values())


def test_registered_domains(spark):
    hosts = {"www.a.gov.uk": "a.gov.uk", "x.y.ac.uk": "y.ac.uk", "www.b.com": "b.com", "c.org": "c.org", "de": "de", "a.b.com.br": "b.com.br", "": ""}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.d for r in rows.select("host", registered_domain(F.col("host"), SECOND_LEVELS).alias("d")).collect()} == hosts


def test_pages_learn_from_documents_that_begin_with_their_title(spark):
    # made-up pages: titles with marks and letters in capitals, and pages without a title beside empty documents with bad labels
    documents = [(1, "News & more\nand what follows"), (2, ""), (3, None), (4, "x" * 80), (5, "News & more")]
    labels = [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)]
    pages = [(1, "<TITLE>News &amp; more</TITLE>"), (2, "<title></title>"), (3, "<p>no title"), (4, f"<title>{'x' * 60}</title>"), (5, None), (6, "<title>else</title>")]
    found = page_outcomes(
        spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("http://a.b/")),
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    assert {r.page_id: r.good for r in found.collect()} == {1: pytest.approx(0.5), 2: None, 3: None, 4: 0.0, 5: None, 6: None}
