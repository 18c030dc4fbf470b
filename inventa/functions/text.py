"""Scalar helpers for URLs, JSON text and times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_segment(url: str | Column, index: int = 4) -> Column:
    """Zero-based piece ``index`` of the URL split on ``/``; NULL when too short.

    ``https://host/groups/W/datasets/D`` gives ``W`` for the default index.
    """
    return F.get(F.split(_col(url), "/"), index)


def join_array(values: str | Column, separator: str) -> Column:
    """Join text items in order; NULL items are skipped and ``[]`` gives ``''``."""
    return F.array_join(_col(values), separator)


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def endpoint_url(template: str, **keys: str | Column) -> Column:
    """Fill ``{name}`` placeholders of a relative URL template from columns.

    ``endpoint_url("groups/{w}/datasets", w="workspaceId")``.  A NULL key gives
    a NULL URL.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(_col(keys[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text read as a timestamp; NULL when it cannot be read.

    Any number of fractional digits is accepted (kept to microseconds).
    """
    return _col(text).try_cast(T.TimestampType())


def strip_quotes(text: str | Column) -> Column:
    """Remove every single quote character."""
    return F.translate(_col(text), "'", "")


_EXCEPTION = T.StructType(
    [T.StructField("errorDescription", T.StringType()), T.StructField("_corrupt_record", T.StringType())]
)


def embedded_error_text(attempts: str | Column) -> Column:
    """The readable error of the first refresh attempt.

    Parses the JSON text in ``serviceExceptionJson`` of the first attempt, takes
    ``errorDescription`` and removes single quotes.  NULL when there is no
    attempt, no exception text, or the text is not a readable JSON object.
    """
    raw = F.get(_col(attempts), 0)["serviceExceptionJson"]
    parsed = F.from_json(raw, _EXCEPTION, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    text = F.when(parsed["_corrupt_record"].isNull(), parsed["errorDescription"])
    return strip_quotes(text)


_DAY_MICROS = 86_400_000_000


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(_DAY_MICROS)).cast("int"))


def utc_minute_of_day(instant: str | Column) -> Column:
    """Minutes since UTC midnight of an instant (0 to 1439)."""
    return F.floor(F.pmod(F.unix_micros(_col(instant)), F.lit(_DAY_MICROS)) / F.lit(60_000_000)).cast("int")


def iso_weekday(day: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6 for a date (no time zone involved)."""
    return F.pmod(F.unix_date(_col(day)) + F.lit(3), F.lit(7)).cast("int")
