"""Classifying landed HTTP responses.

A landed response is usable when its status is 2xx and its body is a JSON
object without an ``error`` key.  The body is parsed once with a declared
schema; cheaper looks at the raw text tell whether it is one whole JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_ok(status: str | Column = "status_code") -> Column:
    """True for 2xx status codes."""
    return _col(status).between(200, 299)


def envelope_schema(item_schema: T.StructType) -> T.StructType:
    """The schema of an envelope body, ``{"value": [item, ...]}``."""
    return T.StructType([T.StructField("value", T.ArrayType(item_schema))])


def _with_control_fields(schema: T.StructType) -> T.StructType:
    names = set(schema.fieldNames())
    fields = list(schema.fields)
    if "error" not in names:
        fields.append(T.StructField("error", T.StringType()))
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def parse_body(body: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON body with a declared schema.

    The result is NULL for a NULL or blank body.  Its ``error`` field holds the
    raw text of an ``error`` key and ``_corrupt_record`` is set when the text is
    not a JSON object or a field has another JSON type.
    """
    return F.from_json(_col(body), _with_control_fields(schema), _OPTIONS)


#: A string of valid JSON: no bare control characters, every backslash with its character.
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'


def _twice(text: Column) -> Column:
    """``[text,text]``: asked with ``$[*]``, a JSON path gives both values with their quotes, which tell the type."""
    return F.concat(F.lit("["), text, F.lit(","), text, F.lit("]"))


def is_json_object(parsed: str | Column, body: str | Column) -> Column:
    """True when the whole body is one JSON object (an empty object counts; a name may be repeated).

    The body is the only element of an array and the only member of an object: text after
    it could close one of them, but not both.  The parser flags single quotes and bare
    control characters, but also values of another type; only then are the strings cut
    out to see whether a quote is left.
    """
    b = _col(body)
    alone = (F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"a":'), b, F.lit("}")))) == 1
    )
    strict = _col(parsed)[CORRUPT].isNull() | ~F.regexp_replace(b, _JSON_STRING, "").rlike("[\"']")
    return F.coalesce(_col(parsed).isNotNull() & b.rlike(r"^\s*\{") & alone & strict, F.lit(False))


def has_error_key(parsed: str | Column, body: str | Column) -> Column:
    """True when the object has an ``error`` key, whatever its value."""
    null_error = _col(body).contains('"error"') & F.array_contains(F.json_object_keys(_col(body)), "error")
    return _col(parsed)["error"].isNotNull() | F.coalesce(null_error, F.lit(False))


def strict_items(body: str | Column, parsed: Column, item_schema: T.StructType) -> Column:
    """The envelope's items with declared types kept strictly.

    The fast parser reads a number as text, and gives up a whole list for one item
    that is not an object.  Bodies where either may have happened are read again item
    by item: values of another type are NULL, and so are all fields of an item that is
    not an object.
    """
    b = _col(body)
    texts = [f.name for f in item_schema.fields if isinstance(f.dataType, T.StringType)]
    other = F.lit(False)
    if texts:
        other = b.rlike('"(?:' + "|".join(texts) + r')"\s*+:\s*+(?!null\b)[^"]')
    value = F.get_json_object(b, "$.value")

    def strict(item: Column) -> Column:
        fields = []
        for f in item_schema.fields:
            text, typed = F.get_json_object(item, f"$.{f.name}"), F.get_json_object(_twice(item), f"$[*].{f.name}")
            if isinstance(f.dataType, T.StringType):
                field = F.when(typed.startswith('["'), text)
            elif isinstance(f.dataType, T.BooleanType):
                field = F.when(typed.startswith("[true"), True).when(typed.startswith("[false"), False)
            else:
                field = F.when(~typed.startswith('["'), F.from_json(text, f.dataType))
            fields.append(field.alias(f.name))
        return F.struct(*fields)

    n = F.when(F.get_json_object(_twice(b), "$[*].value").startswith("[["), F.json_array_length(value))
    place = lambda i: F.concat(F.lit("$["), i.cast("string"), F.lit("]"))
    one_by_one = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.call_function("get_json_object", value, place(i)))
    at_once = F.transform(F.try_variant_get(F.try_parse_json(value), "$", "array<variant>"), lambda x: F.to_json(x))  # not with repeated names
    again = F.when(n > 0, F.transform(F.coalesce(at_once, one_by_one), strict))
    return F.when(parsed[CORRUPT].isNotNull() | other, again).otherwise(parsed["value"])


def reject_reason(status: str | Column, body: str | Column, parsed: str | Column) -> Column:
    """Why a response cannot be used, or NULL when it can.

    In order: ``http_status`` (not 2xx), ``empty_body`` (NULL or white space
    only), ``malformed`` (not a JSON object), ``error_body`` (has an error key).
    """
    p = _col(parsed)
    return (
        F.when(~status_ok(status), F.lit("http_status"))
        .when(_col(body).isNull() | p.isNull(), F.lit("empty_body"))
        .when(~is_json_object(p, body), F.lit("malformed"))
        .when(has_error_key(p, body), F.lit("error_body"))
    )
