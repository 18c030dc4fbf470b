"""Error messages grouped into templates, in which ``<*>`` stands for the words that vary.

Three rules find the varying words of a message:

* words with a digit vary, and so does what follows as a repeated pair such as ``trace 1f trace 2a``;
* up to four words in a row vary if messages exist that are otherwise equal but have another name
  there (all words with a capital letter), or at least eight other wordings of any kind;
* this is applied twice, so a template can have two places for names.

Messages are compared by hashes of what stands before and behind each place, so no two messages
are ever paired, and the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.operators.relational import own_shuffle
from inventa.plans.history import error_messages
from inventa.sources.landed import read_table

VARIES = "<*>"
#: Longest name in words; how many names, or wordings of any kind, make a place vary; fewest words left besides it.
_LONGEST, _NAMES, _WORDINGS, _LEFT = 4, 2, 8, 3


def without_numbers(text: str | Column) -> Column:
    """The text with ``<*>`` for each run of words with digits and for repeated pairs with one."""
    masked = F.regexp_replace(text, r"[^ ]*\d[^ ]*", VARIES)
    masked = F.regexp_replace(masked, r"([^ ]+) <\*>(?: \1 [^ ]+)+", VARIES)
    return F.regexp_replace(masked, r"<\*>(?: <\*>)+", VARIES)


def _with_names(texts: DataFrame) -> DataFrame:
    """``text, template`` for distinct texts: the place that most other texts fill differently becomes ``<*>``."""
    words = texts.select("text", F.split("text", " ").alias("w"))
    places = words.select("text", "w", F.posexplode("w").alias("at", "_")).select("text", "w", "at", F.explode(F.sequence(F.lit(1), F.lit(_LONGEST))).alias("n"))
    places = places.where(F.col("n") + _LEFT <= F.size("w"))
    places = places.where(F.col("at") + F.col("n") <= F.size("w"))
    before, behind = F.slice("w", F.lit(1), F.col("at")), F.slice("w", F.col("at") + F.col("n") + 1, F.size("w"))
    filling = F.array_join(F.slice("w", F.col("at") + 1, F.col("n")), " ")
    name = (F.col("at") > 0) & filling.rlike(r"^(?:[^ ]*\p{Lu}[^ ]*(?: |$))+$")
    places = places.where(~filling.contains(VARIES)).select("text", "at", "n", F.xxhash64(before, F.lit(0), behind).alias("key"), F.xxhash64(filling).alias("filling"), name.alias("name"))
    kinds = places.groupBy("key", "filling").agg(F.max("name").alias("name")).groupBy("key")
    counts = own_shuffle(kinds.agg(F.count("*").alias("wordings"), F.count_if("name").alias("names")))
    score = F.when(F.col("name") & (F.col("names") >= _NAMES), F.col("names")).when(F.col("wordings") >= _WORDINGS, F.col("wordings"))
    chosen = places.join(counts, "key").withColumn("score", score).where("score is not null")
    best = chosen.groupBy("text").agg(F.max(F.struct("score", (-F.col("n")).alias("n"), (-F.col("at")).alias("at"))).alias("b"))
    at, n = -F.col("b.at"), -F.col("b.n")
    filled = F.array_join(F.concat(F.slice("w", F.lit(1), at), F.array(F.lit(VARIES)), F.slice("w", at + n + 1, F.size("w"))), " ")
    template = F.regexp_replace(F.coalesce(filled, "text"), r"<\*>(?: <\*>)+", VARIES)
    return words.join(best, "text", "left").select("text", template.alias("template"))


def message_templates(texts: DataFrame) -> DataFrame:
    """``errorText, template`` for every distinct non-NULL ``errorText``."""
    known = texts.select("errorText").where("errorText is not null").distinct().withColumn("template", without_numbers("errorText"))
    for _ in range(2):
        step = _with_names(known.select(F.col("template").alias("text")).distinct()).withColumnRenamed("template", "next")
        step = own_shuffle(step)
        known = known.join(step, known["template"] == step["text"]).select("errorText", F.col("next").alias("template"))
    return known


def error_templates(messages: DataFrame) -> DataFrame:
    """One row per template: failed refreshes, distinct texts and distinct datasets.

    ``messages`` has ``datasetId`` and ``errorText``.  Equal texts of a dataset are counted
    before they are joined, so one frequent message is no burden.
    """
    counted = messages.where("errorText is not null").groupBy("errorText", "datasetId").agg(F.count("*").alias("refreshes"))
    templates = own_shuffle(message_templates(counted))
    return counted.join(templates, "errorText").groupBy("template").agg(
        F.sum("refreshes").alias("refreshes"), F.countDistinct("errorText").alias("texts"), F.countDistinct("datasetId").alias("datasets")
    )


def error_templates_job(spark: SparkSession, root: str) -> DataFrame:
    return error_templates(error_messages(read_table(spark, root, "refresh_history")))
