"""Building blocks for the reference SQL that states what each job returns.

The SQL runs in DuckDB over the landed tables registered as views under their
own names.  It shares no code with the Spark jobs: it reads JSON with DuckDB's
own functions, so a test comparing the two checks parsing, filtering and
matching independently.
"""

from __future__ import annotations

OK = "status_code BETWEEN 200 AND 299"
OBJECT = "body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'"
NO_ERROR = "NOT json_exists(body, '$.error')"


def latest(table: str) -> str:
    return f"snapshot_at = (SELECT max(snapshot_at) FROM {table})"


def usable(table: str, where: str | None = None, *, dedup: bool = True, error_key_allowed: bool = False) -> str:
    """SELECT of the usable responses of a table (2xx, JSON object, no error key)."""
    base = f"SELECT DISTINCT ON (seq) * FROM {table}" if dedup else f"SELECT * FROM {table}"
    if where:
        base += f" WHERE {where}"
    cond = f"{OK} AND {OBJECT}" + ("" if error_key_allowed else f" AND {NO_ERROR}")
    return f"SELECT r.*, r.body::JSON AS j FROM ({base}) r WHERE {cond}"


def text(json_expr: str, field: str) -> str:
    return f"({json_expr})->>'{field}'"


def boolean(json_expr: str, field: str) -> str:
    return f"CASE json_type(({json_expr})->'{field}') WHEN 'BOOLEAN' THEN (({json_expr})->>'{field}')::BOOLEAN END"


def items(source: str, keys: str, fields: dict[str, str], array: str = "value") -> str:
    """SELECT of one row per element of ``j.<array>``: keys, pos and typed fields.

    ``fields`` maps output names to ``'text'`` or ``'bool'``.
    """
    cols = []
    for name, kind in fields.items():
        fn = boolean if kind == "bool" else text
        cols.append(f'{fn("it", name)} AS "{name}"')
    return (
        f"SELECT {keys}, pos, {', '.join(cols)} FROM ("
        f"SELECT {keys}, pos, (j->'{array}')->(pos) AS it FROM ("
        f"SELECT {keys}, j, unnest(range(coalesce(json_array_length(j->'{array}'), 0)::BIGINT)) AS pos FROM ({source}) s"
        f") x) y"
    )


def instant(expr: str) -> str:
    """ISO-8601 text as a UTC timestamp without zone; NULL when unreadable."""
    return f"timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))"


def url_piece(expr: str) -> str:
    """Zero-based piece 4 of a URL split on '/'."""
    return f"string_split({expr}, '/')[5]"


WORKSPACE_FIELDS = {"id": "text", "name": "text"}
DATASET_FIELDS = {"id": "text", "name": "text", "createdDate": "text", "webUrl": "text", "isRefreshable": "bool"}
REPORT_FIELDS = {"id": "text", "name": "text", "webUrl": "text", "datasetId": "text", "reportType": "text"}
REFRESH_FIELDS = {"requestId": "text", "refreshType": "text", "startTime": "text", "endTime": "text", "status": "text"}
ACCESS_FIELDS = {
    "identifier": "text", "emailAddress": "text", "displayName": "text", "principalType": "text",
    "groupUserAccessRight": "text",
}


def snapshot_items(table: str, fields: dict[str, str], keys: str, *, all_snapshots: bool = False, dedup: bool = True) -> str:
    where = None if all_snapshots else latest(table)
    return items(usable(table, where, dedup=dedup, error_key_allowed=True), keys, fields)
