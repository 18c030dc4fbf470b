"""Workspace provisioning and access: request tables and access lists.

Request tables are the rows a sender would POST; sending them is left to the
caller.  Access lists come from each workspace's newest usable answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventa import schemas
from inventa.functions.responses import is_json_object, status_ok
from inventa.functions.text import endpoint_url
from inventa.operators.envelope import envelope_unnest, parse_once, usable_payloads
from inventa.operators.relational import own_shuffle, text_key
from inventa.plans import sqltext as _q
from inventa.sources.landed import at_snapshot, read_table


def workspace_create_requests(creations: DataFrame) -> DataFrame:
    names = creations.select("name").where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    return names.select(
        "name",
        F.lit("POST").alias("method"),
        F.lit("groups?workspaceV2=True").alias("url"),
        F.to_json(F.struct(F.col("name").alias("name"))).alias("body"),
    )


def created_workspace_ids(creations: DataFrame) -> DataFrame:
    answered = creations.select("seq", "name", "status_code", "body").where(status_ok())
    parsed = parse_once(answered, schemas.CREATION_ANSWER, name="_p")
    ok = parsed.where(is_json_object("_p", "body") & F.col("_p.id").isNotNull())
    return ok.select("seq", "name", F.col("_p.id").alias("workspaceId"))


def capacity_list(capacity_pages: DataFrame) -> DataFrame:
    items = envelope_unnest(capacity_pages.select("seq", "status_code", "body"), schemas.CAPACITY_ITEM, ("seq",))
    return items.select("seq", "pos", F.col("id").alias("capacityId"), "displayName", "sku", "state")


def capacity_assignment_requests(created: DataFrame, capacities: DataFrame) -> DataFrame:
    """Every created workspace paired with the first listed capacity.

    The default capacity is one value, attached as a scalar subquery.
    """
    first = capacities.select(F.min(F.struct("seq", "pos", "capacityId"))["capacityId"]).scalar()
    ws = created.select("workspaceId").where(F.col("workspaceId").isNotNull()).distinct()
    body = F.when(first.isNotNull(), F.to_json(F.struct(first.alias("capacityId"))))
    return ws.select(
        "workspaceId",
        F.lit("POST").alias("method"),
        endpoint_url("groups/{w}/AssignToCapacity", w="workspaceId").alias("url"),
        body.alias("body"),
    )


def access_grant_requests(grants: DataFrame) -> DataFrame:
    g = grants.where(
        F.col("principal_type").isin("User", "Group") & F.col("principal").isNotNull() & F.col("access_right").isNotNull()
    ).select(
        F.col("workspace_id").alias("workspaceId"),
        F.col("principal_type").alias("principalType"),
        "principal",
        F.col("access_right").alias("accessRight"),
    ).distinct()
    user = F.to_json(F.struct(
        F.col("principal").alias("emailAddress"), F.col("accessRight").alias("groupUserAccessRight"),
        F.lit("User").alias("principalType"),
    ))
    group = F.to_json(F.struct(
        F.col("principal").alias("identifier"), F.col("accessRight").alias("groupUserAccessRight"),
        F.lit("Group").alias("principalType"),
    ))
    return g.select(
        "workspaceId", "principalType", "principal", "accessRight",
        F.lit("POST").alias("method"),
        endpoint_url("groups/{w}/users", w="workspaceId").alias("url"),
        F.when(F.col("principalType") == "User", user).otherwise(group).alias("body"),
    )


def latest_access_payloads(access_pages: DataFrame) -> DataFrame:
    """Per workspace, the ``value`` array of its usable answer with the greatest seq."""
    p = usable_payloads(access_pages.select("workspace_id", "seq", "status_code", "body"), schemas.ACCESS_ITEM,
                        ("workspace_id", "seq"), dedup=False)
    return p.groupBy("workspace_id").agg(F.max(F.struct("seq", "value")).alias("l")).select(
        F.col("workspace_id").alias("workspaceId"), F.col("l.value").alias("value")
    )


def workspace_access_list(access_pages: DataFrame) -> DataFrame:
    latest = latest_access_payloads(access_pages)
    return latest.select("workspaceId", F.explode("value").alias("it")).select(
        "workspaceId", *[F.col(f"it.{f}").alias(f) for f in schemas.ACCESS_ITEM.fieldNames()]
    )


def workspace_admins(access: DataFrame) -> DataFrame:
    return access.where(F.col("groupUserAccessRight") == "Admin").select("workspaceId", "identifier", "principalType").distinct()


def missing_grants(requests: DataFrame, access_pages: DataFrame) -> DataFrame:
    """Requested grants not yet shown by the workspace's current access list."""
    latest = latest_access_payloads(access_pages)
    present = latest.select("workspaceId", F.explode("value").alias("it")).select(
        "workspaceId",
        F.explode(F.array(text_key("it.identifier"), text_key("it.emailAddress"))).alias("key"),
        F.col("it.groupUserAccessRight").alias("accessRight"),
    ).where(F.col("key").isNotNull()).distinct()
    listed = latest.select("workspaceId")
    req = requests.select("workspaceId", "principalType", "principal", "accessRight").withColumn("key", text_key("principal"))
    return (
        req.join(own_shuffle(listed), "workspaceId", "left_semi")
        .join(own_shuffle(present), ["workspaceId", "key", "accessRight"], "left_anti")
        .select("workspaceId", "principalType", "principal", "accessRight")
    )


def grant_right_changes(requests: DataFrame, access_pages: DataFrame) -> DataFrame:
    """Requested grants whose principal already holds another right on the workspace.

    Principals match as in :func:`missing_grants` (identifier or e-mail,
    trimmed and case-insensitive).  A request whose right is already held is
    not a change and gives no row.  ``currentRights`` lists the rights the
    principal holds there now, sorted; it has at most one entry per right.
    """
    latest = latest_access_payloads(access_pages)
    held = latest.select("workspaceId", F.explode("value").alias("it")).select(
        "workspaceId",
        F.explode(F.array(text_key("it.identifier"), text_key("it.emailAddress"))).alias("key"),
        F.col("it.groupUserAccessRight").alias("right"),
    ).where(F.col("key").isNotNull() & F.col("right").isNotNull()).distinct()
    req = requests.select("workspaceId", "principalType", "principal", "accessRight").withColumn("key", text_key("principal"))
    matched = req.join(held, ["workspaceId", "key"])
    per = matched.groupBy("workspaceId", "principalType", "principal", "accessRight").agg(
        F.array_sort(F.collect_set("right")).alias("currentRights"),
        F.max((F.col("right") == F.col("accessRight")).cast("int")).alias("_held"),
    )
    return per.where(F.col("_held") == 0).select(
        "workspaceId", "principalType", "principal", F.col("accessRight").alias("requestedRight"), "currentRights"
    )


def principal_summary(access: DataFrame) -> DataFrame:
    a = access.where(F.col("identifier").isNotNull()).select(
        text_key("identifier").alias("principal"), "workspaceId", "groupUserAccessRight"
    )
    return a.groupBy("principal").agg(
        F.countDistinct("workspaceId").alias("workspaces"),
        F.countDistinct(F.when(F.col("groupUserAccessRight") == "Admin", F.col("workspaceId"))).alias("admin_workspaces"),
    )


# Entry points

def capacity_workspace_counts(workspace_pages: DataFrame, capacity_pages: DataFrame, snapshot=None) -> DataFrame:
    """Per capacity, how many workspaces of a snapshot run on it.

    A workspace's capacity is the ``capacityId`` of its last listing by
    (seq, position); capacity ids are compared case-insensitively.  Every
    listed capacity gets a row (``workspaces`` 0 when none runs on it), with
    the name, sku and state of its last listing; capacity ids that workspaces
    name but no capacity list holds get a row with ``listed`` false, so
    assignments to unknown capacities stand out.
    """
    pages = at_snapshot(workspace_pages.select("snapshot_at", "seq", "status_code", "body"), snapshot)
    items = envelope_unnest(pages, schemas.WORKSPACE_CAPACITY_ITEM, ("seq",), dedup=False).where(F.col("id").isNotNull())
    last = items.groupBy("id").agg(F.max(F.struct("seq", "pos", "capacityId")).alias("l"))
    on = last.where(F.col("l.capacityId").isNotNull()).groupBy(F.upper("l.capacityId").alias("key")).agg(
        F.count("*").alias("workspaces")
    )
    caps = capacity_list(capacity_pages).where(F.col("capacityId").isNotNull())
    listed = caps.groupBy(F.upper("capacityId").alias("key")).agg(
        F.max(F.struct("seq", "pos", "capacityId", "displayName", "sku", "state")).alias("c")
    )
    j = listed.join(on, "key", "full_outer")
    return j.select(
        F.coalesce(F.col("c.capacityId"), F.col("key")).alias("capacityId"),
        F.col("c.displayName").alias("displayName"),
        F.col("c.sku").alias("sku"),
        F.col("c.state").alias("state"),
        F.coalesce("workspaces", F.lit(0)).alias("workspaces"),
        F.col("c").isNotNull().alias("listed"),
    )


def grant_right_changes_job(spark: SparkSession, root: str) -> DataFrame:
    requests = access_grant_requests(read_table(spark, root, "grant_requests"))
    return grant_right_changes(requests, read_table(spark, root, "access_pages"))


def capacity_workspace_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_workspace_counts(read_table(spark, root, "workspace_pages"), read_table(spark, root, "capacity_pages"))


def workspace_create_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return workspace_create_requests(read_table(spark, root, "workspace_creations"))


def created_workspace_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return created_workspace_ids(read_table(spark, root, "workspace_creations"))


def capacity_list_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_list(read_table(spark, root, "capacity_pages"))


def capacity_assignment_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return capacity_assignment_requests(created_workspace_ids_job(spark, root), capacity_list_job(spark, root))


def access_grant_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return access_grant_requests(read_table(spark, root, "grant_requests"))


def workspace_access_list_job(spark: SparkSession, root: str) -> DataFrame:
    return workspace_access_list(read_table(spark, root, "access_pages"))


def workspace_admins_job(spark: SparkSession, root: str) -> DataFrame:
    return workspace_admins(workspace_access_list_job(spark, root))


def missing_grants_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_grants(access_grant_requests_job(spark, root), read_table(spark, root, "access_pages"))


def principal_access_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return principal_summary(workspace_access_list_job(spark, root))


# Reference SQL (DuckDB).

WORKSPACE_CREATE_REQUESTS_SQL = """SELECT DISTINCT name, 'POST' AS method, 'groups?workspaceV2=True' AS url,
  json_object('name', name)::VARCHAR AS body FROM workspace_creations WHERE name IS NOT NULL AND name <> ''"""

CREATED_WORKSPACE_IDS_SQL = f"""SELECT seq, name, body::JSON->>'id' AS "workspaceId" FROM workspace_creations
  WHERE {_q.OK} AND {_q.OBJECT} AND body::JSON->>'id' IS NOT NULL"""

_CAP = _q.items(_q.usable("capacity_pages"), "seq", {"id": "text", "displayName": "text", "sku": "text", "state": "text"})

CAPACITY_LIST_SQL = f"""SELECT seq, pos::INTEGER AS pos, id AS "capacityId", "displayName", sku, state FROM ({_CAP}) c"""

CAPACITY_ASSIGNMENT_REQUESTS_SQL = f"""SELECT DISTINCT "workspaceId", 'POST' AS method, 'groups/' || "workspaceId" || '/AssignToCapacity' AS url,
  (SELECT json_object('capacityId', arg_min(id, (seq, pos)))::VARCHAR FROM ({_CAP}) c HAVING count(*) > 0) AS body
  FROM ({CREATED_WORKSPACE_IDS_SQL}) w"""

ACCESS_GRANT_REQUESTS_SQL = """SELECT DISTINCT workspace_id AS "workspaceId", principal_type AS "principalType", principal,
  access_right AS "accessRight", 'POST' AS method, 'groups/' || workspace_id || '/users' AS url,
  CASE WHEN principal_type = 'User'
       THEN json_object('emailAddress', principal, 'groupUserAccessRight', access_right, 'principalType', 'User')
       ELSE json_object('identifier', principal, 'groupUserAccessRight', access_right, 'principalType', 'Group') END::VARCHAR AS body
  FROM grant_requests WHERE principal_type IN ('User', 'Group') AND principal IS NOT NULL AND access_right IS NOT NULL"""

_LATEST_ACCESS = f"""SELECT workspace_id, arg_max(j, seq) AS j, max(seq) AS seq FROM ({_q.usable('access_pages', dedup=False)}) u GROUP BY workspace_id"""
_ACCESS = _q.items(_LATEST_ACCESS, "workspace_id", _q.ACCESS_FIELDS)

WORKSPACE_ACCESS_LIST_SQL = f"""SELECT workspace_id AS "workspaceId", identifier, "emailAddress", "displayName", "principalType",
  "groupUserAccessRight" FROM ({_ACCESS}) a"""

WORKSPACE_ADMINS_SQL = f"""SELECT DISTINCT "workspaceId", identifier, "principalType" FROM ({WORKSPACE_ACCESS_LIST_SQL}) a
  WHERE "groupUserAccessRight" = 'Admin'"""

_KEY = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

MISSING_GRANTS_SQL = f"""SELECT "workspaceId", "principalType", principal, "accessRight" FROM ({ACCESS_GRANT_REQUESTS_SQL}) r
  WHERE "workspaceId" IN (SELECT workspace_id FROM ({_LATEST_ACCESS}) l)
  AND NOT EXISTS (SELECT 1 FROM ({WORKSPACE_ACCESS_LIST_SQL}) a WHERE a."workspaceId" = r."workspaceId"
    AND a."groupUserAccessRight" = r."accessRight"
    AND ({_KEY.format('a.identifier')} = {_KEY.format('r.principal')} OR {_KEY.format('a."emailAddress"')} = {_KEY.format('r.principal')}))"""

PRINCIPAL_ACCESS_SUMMARY_SQL = f"""SELECT {_KEY.format('identifier')} AS principal, count(DISTINCT "workspaceId") AS workspaces,
  count(DISTINCT "workspaceId") FILTER (WHERE "groupUserAccessRight" = 'Admin') AS admin_workspaces
  FROM ({WORKSPACE_ACCESS_LIST_SQL}) a WHERE identifier IS NOT NULL GROUP BY 1"""

_WS_CAP = _q.snapshot_items("workspace_pages", {"id": "text", "capacityId": "text"}, "seq", dedup=False)
_CAPS = _q.items(_q.usable("capacity_pages", dedup=False), "seq", {"id": "text", "displayName": "text", "sku": "text", "state": "text"})

CAPACITY_WORKSPACE_COUNTS_SQL = f"""WITH ws AS (SELECT id, arg_max_null("capacityId", seq * 1000000 + pos) AS cap FROM ({_WS_CAP}) w
      WHERE id IS NOT NULL GROUP BY id),
  used AS (SELECT upper(cap) AS key, count(*) AS n FROM ws WHERE cap IS NOT NULL GROUP BY 1),
  caps AS (SELECT upper(id) AS key,
      arg_max_null(struct_pack(id := id, d := "displayName", s := sku, st := state), seq * 1000000 + pos) AS c
      FROM ({_CAPS}) c WHERE id IS NOT NULL GROUP BY 1)
  SELECT coalesce(caps.c.id, used.key) AS "capacityId", caps.c.d AS "displayName", caps.c.s AS sku, caps.c.st AS state,
    coalesce(used.n, 0) AS workspaces, caps.key IS NOT NULL AS listed
  FROM caps FULL OUTER JOIN used ON caps.key = used.key"""

GRANT_RIGHT_CHANGES_SQL = f"""WITH held AS (SELECT DISTINCT "workspaceId", k, r FROM (
    SELECT "workspaceId", unnest([{_KEY.format('identifier')}, {_KEY.format('"emailAddress"')}]) AS k, "groupUserAccessRight" AS r
    FROM ({WORKSPACE_ACCESS_LIST_SQL}) a) x WHERE k IS NOT NULL AND r IS NOT NULL)
  SELECT q."workspaceId", q."principalType", q.principal, q."accessRight" AS "requestedRight", list_sort(list(DISTINCT h.r)) AS "currentRights"
  FROM ({ACCESS_GRANT_REQUESTS_SQL}) q JOIN held h ON h."workspaceId" = q."workspaceId" AND h.k = {_KEY.format('q.principal')}
  GROUP BY q."workspaceId", q."principalType", q.principal, q."accessRight"
  HAVING NOT bool_or(h.r = q."accessRight")"""
