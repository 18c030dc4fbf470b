"""URL filtering by host reputation, shrunk towards the registered domain and suffix.

A host's share of good pages is uncertain while few of its pages are labelled.  Each
level lends its estimate to the one below as a beta prior: all pages to a suffix such
as ``org``, the suffix to a registered domain, the domain to a host.  How much a prior
counts is estimated from how far the groups of a level really differ.  A host is
blocked when even the upper end of its posterior range lies below what is wanted.
Explicit rules come before reputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import shared_dir

#: Labels under which country domains (two letters) commonly register names, as in ``co.uk``.
SECOND_LEVELS = [
    "ac", "asn", "asso", "biz", "co", "com", "edu", "firm", "gen", "go", "gob", "gouv", "gov", "govt", "gv", "id", "ind", "info", "k12", "lg",
    "ltd", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "police", "re", "res", "sch", "school", "web",
]


def url_host(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, second_levels: list[str]) -> Column:
    """The host's last two labels, or three below a country's ``second_levels`` such as ``co.uk``."""
    two = F.substring_index(host, ".", -2)
    long = (F.length(F.substring_index(host, ".", -1)) == 2) & F.substring_index(two, ".", 1).isin(second_levels)
    return F.when(long, F.substring_index(host, ".", -3)).otherwise(two)


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many pages a prior counts for: the less groups differ beyond chance (method of moments), the more."""
    p = F.col("good") / F.col("n")
    chance = prior * (1 - prior)
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (p - prior) ** 2).alias("spread"), F.sum(chance).alias("chance"), F.sum((F.col("n") - 1) * chance).alias("room")
    ).first()
    if not row.room or row.spread is None:
        return 10.0
    same = max((row.spread - row.chance) / row.room, 1e-3)
    return float(min(1000.0, max(2.0, 1 / same - 1)))


def host_reputation(pages: DataFrame, second_levels: list[str] = SECOND_LEVELS, width: float = 1.645) -> DataFrame:
    """One row per host: ``host, pages, good, mean, low, high``.

    ``pages`` has ``url`` and ``good`` (share of good, 0 to 1; null where not
    labelled).  ``low`` and ``high`` are ``width`` standard deviations of the beta
    posterior from its mean.  Counts are combined before they are shuffled, so a
    host with a large part of all pages is no burden.  Without any labels every
    host has mean 0.5.
    """
    shared_dir(pages.sparkSession)
    host = url_host("url")
    counts = pages.groupBy(host.alias("host")).agg(
        F.count("*").alias("pages"), F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).cast("double").alias("good")
    )
    domain = registered_domain(F.col("host"), second_levels)
    suffix = F.when(F.instr("domain", ".") > 0, F.expr("substring(domain, instr(domain, '.') + 1)")).otherwise(F.col("domain"))
    counts = counts.withColumn("domain", domain).withColumn("suffix", suffix).checkpoint()
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    prior = (total.good + 1) / (total.n + 2) if total.n else 0.5
    mean = lambda prior, strength: (F.col("good") + prior * F.lit(strength)) / (F.col("n") + F.lit(strength))

    def level(key: str, above: list[str]) -> DataFrame:
        return counts.groupBy(key, *above).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    suffixes = level("suffix", [])
    suffixes = suffixes.select("suffix", mean(F.lit(prior), _strength(suffixes, F.lit(prior))).alias("suffix_mean"))
    domains = level("domain", ["suffix"]).join(suffixes, "suffix")
    domains = domains.select("domain", mean(F.col("suffix_mean"), _strength(domains, F.col("suffix_mean"))).alias("domain_mean"))
    hosts = counts.join(domains, "domain")
    strength = _strength(hosts, F.col("domain_mean"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + strength + 1))
    return hosts.withColumn("mean", mean(F.col("domain_mean"), strength)).select(
        "host", "pages", "good", "mean",
        F.greatest(F.lit(0.0), F.col("mean") - width * deviation).alias("low"),
        F.least(F.lit(1.0), F.col("mean") + width * deviation).alias("high"),
    )


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], least_good: float = 0.5, id_column: str = "page_id") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` are (verdict, domain, start of path).  A rule holds for the domain and
    all its subdomains; the longest that fits decides.  Otherwise a page is blocked if
    its host's reputation lies below ``least_good`` with its whole posterior range.
    A null url, or one without ``://``, has an empty host and path, and such pages
    share one reputation.  ``pages`` also has ``good``, as in :func:`host_reputation`.
    """
    judged = host_reputation(pages).select("host", F.when(F.col("high") < least_good, "block").otherwise("allow").alias("reputation"))
    judged = judged.checkpoint()  # so that the join can split a host with very many pages
    rows = pages.select(F.col(id_column), url_host("url").alias("host"), url_path("url").alias("path"))
    found = rows.withColumn("_rule", _rule(F.col("host"), F.col("path"), rules)).join(judged, "host")
    return found.select(id_column, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "reputation").alias("verdict"))


def page_title(html: str | Column) -> Column:
    """The text of the page's title; null without one or if it is blank."""
    title = F.regexp_extract(html, "(?is)<title[^>]*>([^<]*)</title>", 1)
    for code, mark in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(code), F.lit(mark))
    return F.when(F.trim(title) != "", title)


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame, headline_length: int = 60) -> DataFrame:
    """``page_id, url, good``: pages with the quality of the texts that were taken from them.

    A page's title is the beginning, up to ``headline_length`` characters, of its text's first
    line.  ``good`` is the mean label of all documents that begin so; null for pages without a title and where
    no such document has a label.
    """
    shared_dir(pages.sparkSession)
    headline = F.substring(F.substring_index("text", "\n", 1), 1, headline_length)
    named = documents.select("doc_id", headline.alias("headline")).where(F.trim("headline") != "")
    known = named.join(labels.select("doc_id", "quality"), "doc_id").groupBy("headline").agg(F.avg("quality").alias("good")).checkpoint()
    return pages.select("page_id", "url", page_title("html").alias("headline")).join(known, "headline", "left").drop("headline")


#: Verdict, domain and start of the path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judged_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page, by the rules and else by its host's reputation."""
    pages, documents, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("pages", "documents", "labels"))
    return judge_urls(page_outcomes(pages, documents, labels), RULES)
