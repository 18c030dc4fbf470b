"""Apps of the tenant and the cost of its subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.functions.text import parse_instant, utc_date
from inventa.operators.envelope import envelope_unnest
from inventa.plans.fetching import app_list
from inventa.sources.landed import read_table

_PROPERTIES = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("billingCurrency", T.StringType()), T.StructField("cost", T.DoubleType()),
])
USAGE_RECORD = T.StructType([T.StructField("name", T.StringType()), T.StructField("properties", _PROPERTIES)])


def usage_cost_by_day(usage_pages: DataFrame) -> DataFrame:
    """Cost of each subscription per day and currency, and since the start of the month.

    A record listed again under its name counts once, as last listed.  Records are
    combined before they are shuffled by day, so a subscription with very many is no burden.
    Only a finite JSON number is a cost; anything else, also a number written as text, adds 0.
    """
    pages = usage_pages.select("subscription_id", "seq", "status_code", "body")
    items = envelope_unnest(pages, USAGE_RECORD, ("subscription_id", "seq"))
    key = F.coalesce("name", F.concat_ws(":", "seq", "pos"))
    last = F.max(F.struct("seq", "pos", "properties")).alias("last")
    records = items.groupBy("subscription_id", key.alias("record"), F.col("name").isNull().alias("unnamed")).agg(last)
    records = records.select("subscription_id", "last.properties.*").withColumn("usage_date", utc_date(parse_instant("date")))
    days = records.groupBy(F.col("subscription_id").alias("subscriptionId"), "usage_date", F.col("billingCurrency").alias("currency")).agg(
        F.count("*").alias("records"), F.sum(F.when(F.abs("cost") < float("inf"), F.col("cost")).otherwise(0.0)).alias("cost")
    )
    month = Window.partitionBy("subscriptionId", "currency", F.trunc("usage_date", "month")).orderBy("usage_date")
    return days.withColumn("month_to_date", F.when(F.col("usage_date").isNotNull(), F.sum("cost").over(month)))


def usage_cost_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return usage_cost_by_day(read_table(spark, root, "usage_pages"))


def app_list_job(spark: SparkSession, root: str) -> DataFrame:
    return app_list(read_table(spark, root, "app_pages"))


USAGE_COST_BY_DAY_SQL = """WITH items AS (
  SELECT subscription_id, seq, pos, (j->'value')->(pos) AS it FROM (
    SELECT subscription_id, seq, body::JSON AS j, unnest(range(coalesce(json_array_length(body::JSON->'value'), 0)::BIGINT)) AS pos
    FROM (SELECT DISTINCT ON (seq) * FROM usage_pages) p
    WHERE status_code BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND NOT json_exists(body, '$.error')) x),
once AS (SELECT *, it->'properties' AS p FROM items
  QUALIFY it->>'name' IS NULL OR row_number() OVER (PARTITION BY subscription_id, it->>'name' ORDER BY seq DESC, pos DESC) = 1),
days AS (SELECT subscription_id AS "subscriptionId", timezone('UTC', try_cast(p->>'date' AS TIMESTAMPTZ))::DATE AS usage_date,
  p->>'billingCurrency' AS currency, count(*) AS records, sum(CASE WHEN json_type(p->'cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (p->>'cost')::DOUBLE ELSE 0 END) AS cost FROM once GROUP BY ALL)
SELECT *, CASE WHEN usage_date IS NOT NULL THEN sum(cost) OVER (PARTITION BY "subscriptionId", currency, date_trunc('month', usage_date)
  ORDER BY usage_date) END AS month_to_date FROM days"""
