"""Who can reach what: rights that many principals share, and the audience of each dataset."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa.operators.relational import own_shuffle, text_key
from inventa.plans.inventory import dataset_items, report_items
from inventa.plans.provisioning import latest_access_payloads, workspace_access_list
from inventa.sources.landed import read_table


def members_key(*members: str) -> Column:
    """Text that is equal for groups with the same distinct members, led by their number; combines map-side.

    Two 64-bit hashes of each member are combined, so a group's members are never gathered.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *members)) for seed in (1, 2)]
    return F.format_string("%012d:%016x%016x", F.count("*"), *hashes)


def largest_common_sets(held: Mapping[frozenset, int], least: int) -> Iterator[tuple[frozenset, int]]:
    """Every set of items that at least ``least`` holders have in full and that no larger such set contains.

    ``held`` maps sets of items to their number of holders; each result comes with its number of holders.
    The search goes depth first and takes rare items first, so a set's larger ones are found before it.
    """
    found: list[frozenset] = []
    waiting = [(held, None, frozenset(), frozenset().union(*held))]
    while waiting:
        rows, item, chosen, allowed = waiting.pop()
        narrowed: Counter = Counter()
        for items, n in rows.items():
            if item is None or item in items:
                narrowed[items & allowed] += n
        counts: Counter = Counter()
        for items, n in narrowed.items():
            for i in items:
                counts[i] += n
        total = sum(narrowed.values())
        chosen = chosen.union([i for i in counts if counts[i] == total], [] if item is None else [item])
        more = sorted((i for i in counts if least <= counts[i] < total), key=lambda i: (counts[i], i))
        if any(chosen.union(more) <= f for f in found):
            continue
        if not more:
            found.append(chosen)
            yield chosen, total
        waiting += [(narrowed, i, chosen, frozenset(more[at + 1:])) for at, i in reversed(list(enumerate(more)))]


def access_roles(access: DataFrame, least_principals: int = 5) -> DataFrame:
    """Sets of two or more grants that at least ``least_principals`` principals hold in full, as proposals for groups.

    ``access`` has the columns of an access list.  A grant is a workspace with a right; only sets
    that are not part of a larger such set are returned, and they may overlap.

    Grants held by exactly the same principals count as one bundle, so administrators of very many
    workspaces add few items to the search.  Bundles are ordered from rare to common.  Each
    task looks for the sets whose rarest bundle is its own, among the distinct sets of more common bundles
    held with it; a bundle that very many hold has few more common ones, so its group stays small.
    """
    held = access.where("identifier is not null and groupUserAccessRight is not null").select(
        text_key("identifier").alias("principal"), F.concat("workspaceId", F.lit(":"), "groupUserAccessRight").alias("grant")
    ).distinct()
    bundles = held.groupBy("grant").agg(F.count("*").alias("n"), members_key("principal").alias("bundle"))
    bundles = own_shuffle(bundles.where(F.col("n") >= least_principals).select("bundle", "grant"))
    one_each = own_shuffle(bundles.groupBy("bundle").agg(F.min("grant").alias("grant")))
    per_principal = held.join(one_each, "grant").groupBy("principal").agg(F.array_sort(F.collect_list("bundle")).alias("items"))
    sets = per_principal.groupBy("items").agg(F.count("*").alias("n"))
    by_rarest = sets.select("items", "n", F.posexplode("items").alias("pos", "rarest")).select(
        "rarest", "n", F.slice("items", F.col("pos") + 2, F.size("items")).alias("others")
    ).groupBy("rarest", "others").agg(F.sum("n").alias("n"))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = {frozenset(items): int(n) for items, n in zip(group["others"], group["n"])}
        roles = [(key[0], sorted([key[0], *items]), n) for items, n in largest_common_sets(rows, least_principals)]
        return pd.DataFrame(roles, columns=["rarest", "items", "principals"])

    roles = own_shuffle(by_rarest.groupBy("rarest").applyInPandas(search, "rarest string, items array<string>, principals long"))
    larger = roles.select(F.explode("items").alias("rarest"), F.col("items").alias("larger"))
    within = (F.size("larger") > F.size("items")) & (F.size(F.array_except("items", "larger")) == 0)
    largest = roles.alias("r").join(larger.alias("l"), (F.col("r.rarest") == F.col("l.rarest")) & within, "left_anti")
    named = largest.select("items", "principals", F.explode("items").alias("bundle")).join(bundles, "bundle")
    grants = named.groupBy("items", "principals").agg(F.array_sort(F.collect_list("grant")).alias("grants"))
    return grants.where(F.size("grants") > 1).select(
        F.array_join("grants", ", ").alias("grants"), F.size("grants").cast("long").alias("grant_count"), "principals"
    )


def dataset_audience(dataset_pages: DataFrame, report_pages: DataFrame, access_pages: DataFrame) -> DataFrame:
    """How many principals can reach each dataset, and how many of them only through reports in other workspaces.

    A dataset is reached from the workspaces that list it and from those with a report on it.
    ``unknown_workspaces`` counts those without a usable access list, whose principals are missing here.
    Datasets reached from the same workspaces have the same audience, which is worked out once for all of
    them; so a workspace with very many datasets and principals does not pair them.
    """
    listed = dataset_items(dataset_pages, dedup=False).where("id is not null").select("id", "workspace_id", F.lit(True).alias("home"))
    reports = report_items(report_pages, dedup=False).where("datasetId is not null")
    reports = reports.select(F.col("datasetId").alias("id"), "workspace_id", F.lit(False).alias("home")).distinct()
    reports = reports.join(own_shuffle(listed.select("id").distinct()), "id", "left_semi")
    reach = own_shuffle(listed.union(reports).groupBy("id", "workspace_id").agg(F.max("home").alias("home")))
    keys = own_shuffle(reach.groupBy("id").agg(members_key("workspace_id", "home").alias("reach")))
    one_each = keys.groupBy("reach").agg(F.min("id").alias("id"))
    workspaces = own_shuffle(reach.join(own_shuffle(one_each), "id").select("reach", F.col("workspace_id").alias("workspaceId"), "home"))

    known = own_shuffle(latest_access_payloads(access_pages).select("workspaceId", F.lit(True).alias("known")))
    unknown = workspaces.join(known, "workspaceId", "left").groupBy("reach").agg(F.count_if(F.col("known").isNull()).alias("unknown_workspaces"))
    people = workspace_access_list(access_pages).where("identifier is not null")
    people = people.select("workspaceId", text_key("identifier").alias("principal")).distinct()
    reached = workspaces.join(people, "workspaceId").groupBy("reach", "principal").agg(F.max("home").alias("home"))
    audience = reached.groupBy("reach").agg(F.count("*").alias("principals"), F.count_if(~F.col("home")).alias("outside_principals"))
    found = own_shuffle(unknown.join(audience, "reach", "left"))
    return keys.join(found, "reach").select(
        F.col("id").alias("datasetId"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("principals", "outside_principals")], "unknown_workspaces"
    )


def access_roles_job(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "tenant2_responses").where("resource = 'users'")
    return access_roles(workspace_access_list(users))


def dataset_audience_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_audience(*(read_table(spark, root, n) for n in ("dataset_pages", "report_pages", "access_pages")))
