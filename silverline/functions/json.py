"""Strictly typed field extraction from JSON text.

Spark's JSON reader coerces values (a number read into a string column gives
its text).  The declared order schema needs stricter typing: a field keeps its
value only when the JSON value has the declared type.  Parsing into a VARIANT
keeps the JSON type of every value, so the check stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_json_or_null(text: Column) -> Column:
    """A VARIANT for text that is exactly one JSON value, NULL otherwise.

    The parser stops after the first value, so the text is read as the only
    element of an array: text behind the value then makes it invalid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(v: Column) -> Column:
    """True when the variant holds a JSON object (false for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_string(v: Column, name: str) -> Column:
    """The field as text when it is a JSON string, else NULL."""
    value = _field(v, name)
    return F.when(_type_of(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_long(v: Column, name: str) -> Column:
    """The field when it is a JSON integer that fits 64 bits, else NULL."""
    value = _field(v, name)
    return F.when(_type_of(value).isin(*_INTEGER_TYPES),
                  F.try_variant_get(value, "$", "bigint"))


def json_double(v: Column, name: str) -> Column:
    """The field as a double when it is any JSON number, else NULL."""
    value = _field(v, name)
    kind = _type_of(value)
    is_number = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))
