"""Which datasets matter most to what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.operators.relational import own_shuffle
from inventa.operators.walks import walk_scores
from inventa.plans.inventory import dataset_items, report_items, workspace_items
from inventa.sources.landed import read_table


def critical_datasets(workspace_pages: DataFrame, dataset_pages: DataFrame, report_pages: DataFrame) -> DataFrame:
    """One row per listed dataset: how many reports use it, and its score by what depends on it.

    A random walk goes from a report to its dataset, from a dataset to the workspaces that list it, and from
    a workspace to its reports.  So a dataset scores high when many reports use it, and higher when
    these stand in workspaces whose own datasets are much used.  The mean score over all nodes is 1.
    Links to a workspace, dataset or report that is not listed are ignored.
    """
    datasets = own_shuffle(dataset_items(dataset_pages, dedup=False).select("id", "workspace_id").where("id is not null").distinct())
    reports = own_shuffle(report_items(report_pages, dedup=False).select("id", "workspace_id", "datasetId").where("id is not null").distinct())
    node = lambda kind, c: F.concat(F.lit(f"{kind}:"), F.col(c))
    listed = workspace_items(workspace_pages, dedup=False).where("id is not null").select(node("workspace", "id").alias("node"))
    nodes = listed.union(datasets.select(node("dataset", "id"))).union(reports.select(node("report", "id"))).distinct()
    nodes = own_shuffle(nodes)

    links = reports.select(node("report", "id").alias("u"), node("dataset", "datasetId").alias("v"))
    links = links.union(datasets.select(node("dataset", "id"), node("workspace", "workspace_id")))
    links = links.union(reports.select(node("workspace", "workspace_id"), node("report", "id"))).distinct()
    for end in ("u", "v"):
        links = links.join(nodes.withColumnRenamed("node", end), end, "left_semi")
    links = links.select("u", "v").checkpoint()

    scores = walk_scores(nodes, links, [F.col("node").startswith("report:"), F.col("node").startswith("dataset:")])
    used = links.where(F.col("u").startswith("report:")).groupBy(F.col("v").alias("node")).agg(F.count("*").alias("reports"))
    return scores.where(F.col("node").startswith("dataset:")).join(used, "node", "left").select(
        F.expr("substring(node, length('dataset:') + 1)").alias("datasetId"), F.coalesce("reports", F.lit(0).cast("long")).alias("reports"), "score"
    )


def critical_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return critical_datasets(*(read_table(spark, root, n) for n in ("workspace_pages", "dataset_pages", "report_pages")))
