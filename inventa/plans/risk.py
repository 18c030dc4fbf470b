"""Refresh failure risk: a per-dataset probability that the next refresh fails.

Every finished refresh (``Completed`` or ``Failed``) becomes one training
example whose features only use what was known before it started: how many
refreshes the dataset had finished, how many of them failed, whether the
previous one failed and how long ago it started, plus the dataset's current
properties (refreshable flag, number of weekly schedule slots).  A logistic
regression (Spark ML, fitted with distributed tree aggregation) learns the
failure probability from these examples.  Each dataset is then scored with
the features it has *after* its newest refresh, which is the state its next
refresh starts from.

Each refresh's history features come from a range-partitioned prefix sum
per dataset, so a busy dataset is never ordered in a single task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.config import shared_dir
from inventa.functions.text import parse_instant
from inventa.operators.relational import with_prior
from inventa.plans.history import schedule_slots
from inventa.plans.inventory import dataset_items
from inventa.plans.refresh import distinct_refreshes
from inventa.sources.landed import read_table

FEATURES = [
    "has_prior", "log_prior_n", "prior_fail_rate", "last_failed", "log_hours_since_last",
    "is_refreshable", "log_weekly_slots",
]


def finished_refreshes(refresh_history: DataFrame) -> DataFrame:
    """dataset_id, start instant and failed flag of each distinct finished refresh."""
    r = distinct_refreshes(refresh_history).where(F.col("status").isin("Completed", "Failed"))
    return r.select(
        "dataset_id", "requestId", parse_instant("startTime").alias("t"),
        (F.col("status") == "Failed").cast("double").alias("failed"),
    ).where(F.col("t").isNotNull())


def dataset_properties(dataset_pages: DataFrame, schedule_bodies: DataFrame) -> DataFrame:
    """Per listed dataset of the latest snapshot: workspace, refreshable flag and weekly slots."""
    items = dataset_items(dataset_pages, dedup=False).where(F.col("id").isNotNull())
    props = items.groupBy(F.col("id").alias("dataset_id")).agg(
        F.max("workspace_id").alias("workspaceId"),
        F.max(F.coalesce(F.col("isRefreshable").cast("double"), F.lit(0.0))).alias("is_refreshable"),
    )
    slots = schedule_slots(schedule_bodies).groupBy("dataset_id").agg(F.count("*").alias("weekly_slots"))
    return props.join(slots, "dataset_id", "left").select(
        "dataset_id", "workspaceId", "is_refreshable",
        F.log1p(F.coalesce("weekly_slots", F.lit(0)).cast("double")).alias("log_weekly_slots"),
    )


def _prior_features(prior_n, prior_failed, last_failed, hours_since_last) -> list:
    return [
        (prior_n > 0).cast("double").alias("has_prior"),
        F.log1p(prior_n.cast("double")).alias("log_prior_n"),
        ((prior_failed + F.lit(1.0)) / (prior_n + F.lit(2.0))).alias("prior_fail_rate"),
        F.coalesce(last_failed, F.lit(0.0)).alias("last_failed"),
        F.log1p(F.coalesce(hours_since_last, F.lit(0.0))).alias("log_hours_since_last"),
    ]


def training_examples(finished: DataFrame, props: DataFrame, partitions: int | None = None) -> DataFrame:
    """One example per finished refresh, with features from the refreshes before it.

    The per-dataset history comes from :func:`with_prior`, which
    range-partitions refreshes by (dataset, start), so a dataset holding a
    large share of all refreshes is spread over many tasks.
    """
    spark = finished.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ex = with_prior(finished.select("dataset_id", "t", "failed"), "dataset_id", "t", "failed", parts)
    hours = (F.unix_micros("t") - F.unix_micros("prev_order")) / F.lit(3.6e9)
    ex = ex.select(
        "dataset_id", "t", F.col("failed").alias("label"),
        *_prior_features(F.col("prior_n"), F.col("prior_sum"), F.col("prev_value"), hours),
    )
    return ex.join(props.drop("workspaceId"), "dataset_id", "left").fillna(0.0, ["is_refreshable", "log_weekly_slots"])


def scoring_rows(finished: DataFrame, props: DataFrame, at_column: str = "as_of") -> DataFrame:
    """Per dataset: the features its next refresh starts from (after its newest refresh)."""
    summary = finished.groupBy("dataset_id").agg(
        F.count("*").alias("n"),
        F.sum("failed").alias("n_failed"),
        F.max(F.struct("t", "requestId", "failed")).alias("last"),
    )
    datasets = props.join(summary, "dataset_id", "full_outer")
    as_of = finished.select(F.max("t")).scalar()
    return datasets.select(
        "dataset_id", "workspaceId",
        F.coalesce("n", F.lit(0)).alias("finished_refreshes"),
        F.coalesce("n_failed", F.lit(0.0)).cast("long").alias("failed_refreshes"),
        *_prior_features(
            F.coalesce("n", F.lit(0)), F.coalesce("n_failed", F.lit(0.0)), F.col("last.failed"),
            (F.unix_micros(as_of) - F.unix_micros("last.t")) / F.lit(3.6e9),
        ),
        F.coalesce("is_refreshable", F.lit(0.0)).alias("is_refreshable"),
        F.coalesce("log_weekly_slots", F.lit(0.0)).alias("log_weekly_slots"),
    )


def fit_risk_model(examples: DataFrame, reg: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, lr]).fit(examples)


def failure_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("failure_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def refresh_failure_risk(refresh_history: DataFrame, dataset_pages: DataFrame, schedule_bodies: DataFrame) -> DataFrame:
    """Per dataset of the latest inventory (and any with history), the probability its next refresh fails."""
    shared_dir(refresh_history.sparkSession)
    # Training and scoring both read these narrow tables; checkpointing them
    # parses the landed bodies once and cuts the lineage before the fit.
    finished = finished_refreshes(refresh_history).checkpoint()
    props = dataset_properties(dataset_pages, schedule_bodies).checkpoint()
    model = fit_risk_model(training_examples(finished, props))
    scored = failure_probability(model, scoring_rows(finished, props))
    return scored.select(
        F.col("dataset_id").alias("datasetId"), "workspaceId", "finished_refreshes", "failed_refreshes",
        "failure_probability",
    )


def refresh_failure_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_failure_risk(
        read_table(spark, root, "refresh_history"),
        read_table(spark, root, "dataset_pages"),
        read_table(spark, root, "schedule_bodies"),
    )
