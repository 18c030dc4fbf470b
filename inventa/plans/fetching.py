"""Jobs that read remote collections through :mod:`inventa.sources.fetch`.

The request tables are built with Spark from stored inventories or lists of
subscriptions; the answers are landed once and then parsed like any other
landed response table.
"""

from __future__ import annotations

import importlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa import schemas
from inventa.functions.text import endpoint_url
from inventa.operators.envelope import envelope_unnest
from inventa.config import fresh_dir
from inventa.sources.fetch import HttpTransport, Transport, fanout_fetch
from inventa.sources.inline import inline_table

# Relative path of the usage-details collection of a subscription (a public
# cost-management REST endpoint); the API version is passed by the caller.
_REQUEST = T.StructType([T.StructField(c, T.StringType()) for c in ("method", "url", "body")])
_APP_REQUEST = T.StructType([T.StructField(c, T.StringType()) for c in ("collection", "method", "url", "body")])

USAGE_DETAILS_PATH = "subscriptions/{s}/providers/Microsoft.Consumption/usageDetails?api-version={v}"


def app_requests(spark) -> DataFrame:
    """The single tenant-level request listing the apps."""
    return inline_table(spark, [("apps", "GET", "apps", None)], _APP_REQUEST)


def app_list(responses: DataFrame) -> DataFrame:
    """One row per listed app of each usable response: seq, pos and the app fields."""
    return envelope_unnest(responses.select("seq", "status_code", "body"), schemas.APP_ITEM, ("seq",))


def usage_requests(subscriptions: DataFrame, api_version: str, column: str = "subscriptionId") -> DataFrame:
    """One GET per distinct non-NULL subscription id."""
    subs = subscriptions.select(F.col(column).alias("subscriptionId")).where(F.col("subscriptionId").isNotNull()).distinct()
    return subs.select(
        "subscriptionId",
        F.lit("GET").alias("method"),
        endpoint_url(USAGE_DETAILS_PATH, s="subscriptionId", v=F.lit(api_version)).alias("url"),
        F.lit(None).cast("string").alias("body"),
    )


def usage_details_scan(subscriptions: DataFrame, transport: Transport, api_version: str, concurrency: int = 8) -> DataFrame:
    """Raw usage answers, one row per subscription (no cost figure is computed)."""
    return fanout_fetch(usage_requests(subscriptions, api_version), transport, concurrency, keys=["subscriptionId"])


def fetch_inventory(
    spark,
    transport: Transport,
    landing: str,
    database: str | None = None,
    snapshot_at=None,
    concurrency: int = 8,
):
    """Fetch one inventory snapshot and build the three lists from it.

    Lists the workspaces (GET ``groups``), fans out to each distinct
    workspace's datasets and reports, and lands both answer tables below
    ``landing`` before anything reads them, so no request is sent twice.
    With a ``database`` the three inventory tables are overwritten together
    (or left untouched when any answer is bad) and the summary is returned;
    without one nothing is written to the catalog and the three lists are
    returned as ``(workspaces, datasets, reports)``.
    """
    import datetime as dt

    from inventa.plans.inventory import child_fetch_requests, dataset_list, report_list, workspace_list
    from inventa.plans.tables import inventory_snapshot
    from inventa.sources.fetch import land_responses

    at = snapshot_at or dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(at).cast("timestamp").alias("snapshot_at")
    listing = inline_table(spark, [("GET", "groups", None)], _REQUEST).select(stamp, "*")
    ws = land_responses(fanout_fetch(listing, transport, 1, keys=["snapshot_at"]), f"{landing}/workspace_pages")
    ws_pages = ws.select("snapshot_at", "seq", "fetched_at", "status_code", "body")
    requests = child_fetch_requests(ws_pages).select(stamp, "*")
    children = land_responses(
        fanout_fetch(requests, transport, concurrency, keys=["snapshot_at", "workspaceId"]), f"{landing}/child_pages"
    )

    def pages(kind: str) -> DataFrame:
        return children.where(F.col("url").endswith(f"/{kind}")).select(
            "snapshot_at", F.col("workspaceId").alias("workspace_id"), "seq", "fetched_at", "status_code", "body"
        )

    ds_pages, rp_pages = pages("datasets"), pages("reports")
    if database:
        return inventory_snapshot(spark, ws_pages, ds_pages, rp_pages, database)
    return workspace_list(ws_pages), dataset_list(ds_pages), report_list(rp_pages)


def fetch_refresh_properties(dataset_list: DataFrame, transport: Transport, landing: str, concurrency: int = 8) -> DataFrame:
    """Fetch every listed dataset's refresh schedule and latest refresh, then join them per dataset.

    ``dataset_list`` is a stored dataset list (``workspaceId``, ``datasetId``, ...).
    Two GET requests per dataset are sent from the executors and landed
    below ``landing``; the answers are then read like landed schedule bodies
    and refresh histories.  No dataset passes through the driver.
    """
    from inventa.plans.refresh import dataset_fetch_requests, dataset_refresh_properties
    from inventa.sources.fetch import land_responses

    requests = dataset_fetch_requests(dataset_list)
    answers = land_responses(
        fanout_fetch(requests, transport, concurrency, keys=["workspaceId", "datasetId", "kind"]), f"{landing}/dataset_answers"
    )

    def bodies(kind: str) -> DataFrame:
        return answers.where(F.col("kind") == kind).select(
            F.col("workspaceId").alias("workspace_id"), F.col("datasetId").alias("dataset_id"),
            "seq", "fetched_at", "status_code", "body",
        )

    return dataset_refresh_properties(dataset_list, bodies("schedule"), bodies("latest_refresh"))


# Entry points for the command line.  ``service`` is the service's base address.

class BearerToken:
    """Request headers with the token that an environment variable holds where the request is sent."""

    def __init__(self, variable: str):
        self.variable = variable

    def __call__(self) -> dict:
        return {"Authorization": f"Bearer {os.environ[self.variable]}"}


def transport_to(service: str, token_variable: str | None = None, transport: str | None = None) -> Transport:
    """An HTTP transport, or what ``transport`` (``package.module:name``) makes of the address."""
    if transport:
        module, name = transport.split(":")
        return getattr(importlib.import_module(module), name)(service)
    return HttpTransport(service, BearerToken(token_variable) if token_variable else None)


def fetch_inventory_job(
    spark: SparkSession, service: str, database: str | None = None, landing: str | None = None, concurrency: str | int = 8,
    token_variable: str | None = None, transport: str | None = None,
) -> DataFrame:
    """Ask the service for all workspaces, datasets and reports, and overwrite the three inventory tables.

    The answers are landed in ``landing`` (default a new folder), the tables are those of ``database`` (default a new one).
    """
    from inventa.plans.tables import create_database

    send = transport_to(service, token_variable, transport)
    return fetch_inventory(spark, send, landing or fresh_dir(spark, "landing"), create_database(spark, database), concurrency=int(concurrency))


def usage_details_scan_job(
    spark: SparkSession, service: str, subscriptions: str, api_version: str, concurrency: str | int = 8,
    token_variable: str | None = None, transport: str | None = None,
) -> DataFrame:
    """Raw usage answers for the subscriptions in column ``subscription_id`` of the Parquet table ``subscriptions``."""
    ids = spark.read.parquet(subscriptions).withColumnRenamed("subscription_id", "subscriptionId")
    return usage_details_scan(ids, transport_to(service, token_variable, transport), api_version, int(concurrency))
