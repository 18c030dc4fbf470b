"""Unnesting landed envelope responses into typed item rows.

Flow per response table: parse the body once with a narrow declared schema,
classify the response, keep usable ones, drop repeated landings of the same
``seq`` on the small parsed form (not on the raw body), then ``posexplode`` the
``value`` array.  Nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inventa.functions.responses import envelope_schema, parse_body, reject_reason, strict_items

PARSED = "_parsed"


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds column ``name``, produced by a one-element ``inline``.

    The optimizer copies a plain expression into every filter and column that reads it;
    it never copies a generator, so ``value`` is worked out once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_once(df: DataFrame, schema: T.StructType, body: str = "body", name: str = PARSED) -> DataFrame:
    """Adds column ``name``: ``body`` parsed once with ``schema`` (see :func:`parse_body`)."""
    return computed_once(df, name, parse_body(body, schema))


def classify(responses: DataFrame, payload_schema: T.StructType, envelope: bool = True) -> DataFrame:
    """Adds the parsed body (``_parsed``) and ``reason`` (NULL for usable responses); drops ``body``."""
    parsed = parse_once(responses, envelope_schema(payload_schema) if envelope else payload_schema)
    parsed = computed_once(parsed, "reason", reject_reason("status_code", "body", PARSED))
    if envelope:
        items = F.when(F.col("reason").isNull() | (F.col("reason") == "error_body"), strict_items("body", F.col(PARSED), payload_schema))
        parsed = computed_once(parsed, "_items", items).withColumn(PARSED, F.struct(F.col("_items").alias("value"))).drop("_items")
    return parsed.drop("body")


def usable_payloads(
    responses: DataFrame,
    payload_schema: T.StructType,
    keys: Sequence[str],
    *,
    envelope: bool = True,
    dedup: bool = True,
    error_key_allowed: bool = False,
) -> DataFrame:
    """One row per usable response: ``keys`` and the parsed payload fields.

    For envelopes the payload is the ``value`` array.  With ``dedup``, rows
    landed more than once under the same ``seq`` count once.  With
    ``error_key_allowed``, a 2xx object that also has an ``error`` key is usable.
    """
    ok = responses.where(F.col("status_code").between(200, 299))
    fine = F.col("reason").isNull() | (F.lit(error_key_allowed) & (F.col("reason") == "error_body"))
    c = classify(ok, payload_schema, envelope).where(fine)
    if envelope:
        out = c.select(*keys, F.col(f"{PARSED}.value").alias("value"))
    else:
        out = c.select(*keys, *[F.col(f"{PARSED}.{f}").alias(f) for f in payload_schema.fieldNames()])
    return out.dropDuplicates(["seq"]) if dedup and "seq" in keys else out


def envelope_unnest(
    responses: DataFrame,
    item_schema: T.StructType,
    keys: Sequence[str] = ("seq",),
    *,
    dedup: bool = True,
) -> DataFrame:
    """One row per element of ``value`` of each usable response.

    Columns: ``keys``, ``pos`` (zero-based position in the array) and the item
    fields of ``item_schema``.  ``{}`` and ``{"value": []}`` give no rows; bad
    responses give none either (see :func:`response_rejects`).
    """
    payloads = usable_payloads(responses, item_schema, keys, dedup=dedup)
    return payloads.select(*keys, F.posexplode("value").alias("pos", "item")).select(
        *keys, "pos", *[F.col(f"item.{f}").alias(f) for f in item_schema.fieldNames()]
    )


_NO_FIELDS = T.StructType([])


def response_rejects(responses: DataFrame, keys: Sequence[str], *, dedup: bool = True) -> DataFrame:
    """One row per unusable response: ``keys``, ``status_code`` and ``reason``."""
    c = classify(responses.select(*keys, "status_code", "body"), _NO_FIELDS, envelope=False)
    out = c.where(F.col("reason").isNotNull()).select(*keys, "status_code", "reason")
    return out.dropDuplicates(["seq"]) if dedup and "seq" in keys else out
