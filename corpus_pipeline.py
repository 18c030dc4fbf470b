"""Prepare a corpus for training: filter, remove duplicates and benchmark passages, pack.

``run(spark, folder)`` applies the stages to ``folder/documents.parquet``.  Each stage
reads all that the one before kept; models learn from the folder's own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import fresh_dir
from inventa.llm.decontamination import drop_contaminated
from inventa.llm.language import fit_language_network, held_out, identify_language
from inventa.llm.near_duplicates import keep_one_of_each_class
from inventa.llm.packing import pack_documents
from inventa.llm.tokens import default_tokenizer
from inventa.llm.toxicity import fit_toxicity_index, score_toxicity


def plain_names(docs: DataFrame) -> dict[str, str]:
    """Each column's name while an operator works on the rows, so that none can clash with the operator's own."""
    return {c: f"column_{i}" for i, c in enumerate(docs.columns)}


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, whose ``lang`` is filled in with the likeliest learned language where it was null."""
    network = fit_language_network(spark.read.parquet(f"{sf_dir}/documents.parquet").where(~held_out()))
    names = plain_names(docs)
    rows = docs.toDF(*names.values())
    found = identify_language(rows, network, text_column=names["text"], keep=rows.columns).where("lang_pred != 'und'")
    return found.select(*[(F.coalesce(n, "lang_pred") if c == "lang" else F.col(n)).alias(c) for c, n in names.items()])


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    index = fit_toxicity_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    names = plain_names(docs)
    rows = docs.toDF(*names.values())
    found = score_toxicity(rows, index, text_column=names["text"], keep=rows.columns).where("score < 0.5")
    return found.select(*[F.col(n).alias(c) for c, n in names.items()])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("language", language),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := fresh_dir(spark, name))
        docs = spark.read.parquet(path)
    return docs
