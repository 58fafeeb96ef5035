"""Validating a raw feed line and reading post fields from it.

A line is parsed once into a VARIANT. Types are read from the variant, so a
``text`` that is a number or an array is recognised as such instead of being
coerced to a string the way ``from_json`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_JSON = "not_json"
NO_TEXT = "no_text"
NOT_STRING = "not_string"

_INTEGER = "BIGINT"
_STRING = "STRING"


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def typed_field(v: Column, path: str, sql_type: str, variant_type: str) -> Column:
    """The value at ``path`` when its JSON type is ``variant_type``, else NULL."""
    return F.when(F.schema_of_variant(_field(v, path)) == variant_type, F.try_variant_get(v, path, sql_type))


def deleted_post_id(v: Column) -> Column:
    """The id of the post that a parsed delete notice names, or NULL."""
    return typed_field(v, "$.delete.status.id", "bigint", _INTEGER)


def reject_reason(v: Column) -> Column:
    """Why a parsed line is not a post, or NULL when it is one.

    ``v`` is ``try_parse_json(value)``: NULL means the line is not JSON. A line
    whose top-level value is not an object, or lacks a key spelt exactly
    ``text``, has no text; a ``text`` that is not a JSON string is rejected too.
    """
    text = _field(v, "$.text")
    return (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(text.isNull(), F.lit(NO_TEXT))
        .when(F.schema_of_variant(text) != _STRING, F.lit(NOT_STRING))
    )


def post_fields(v: Column) -> list[Column]:
    """Post columns read from a parsed line; a field of the wrong JSON type is NULL."""
    return [
        typed_field(v, "$.id", "bigint", _INTEGER).alias("post_id"),
        typed_field(v, "$.ts_us", "bigint", _INTEGER).alias("ts_us"),
        typed_field(v, "$.user.id", "bigint", _INTEGER).alias("user_id"),
        typed_field(v, "$.lang", "string", _STRING).alias("lang"),
        typed_field(v, "$.text", "string", _STRING).alias("text"),
    ]
