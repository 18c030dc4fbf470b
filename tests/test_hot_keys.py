"""A dataset used by half of all reports is split over several tasks when reports are joined to it."""

import pytest
from pyspark.sql import functions as F

from inventa.operators.relational import own_shuffle

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_key_is_split(spark, how):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        reports = spark.range(0, 60_000, 1, 6).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
        once = spark.range(0, 3_000).select((F.col("id") % 1_500).alias("k")).distinct()
        joined = reports.join(own_shuffle(once), "k", how)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
