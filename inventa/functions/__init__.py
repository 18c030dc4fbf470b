"""Column expressions built from native Spark functions (no Python UDFs)."""

from inventa.functions.responses import (
    envelope_schema,
    has_error_key,
    is_json_object,
    parse_body,
    reject_reason,
    status_ok,
)
from inventa.functions.text import (
    embedded_error_text,
    endpoint_url,
    iso_weekday,
    join_array,
    parse_instant,
    strip_quotes,
    url_segment,
    utc_date,
    utc_minute_of_day,
)

__all__ = [
    "embedded_error_text",
    "endpoint_url",
    "envelope_schema",
    "iso_weekday",
    "has_error_key",
    "is_json_object",
    "join_array",
    "parse_body",
    "parse_instant",
    "reject_reason",
    "status_ok",
    "strip_quotes",
    "url_segment",
    "utc_date",
    "utc_minute_of_day",
]
