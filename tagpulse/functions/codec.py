"""Count message payloads: bare decimal integers as UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, after trimming white space.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"

REASON_NULL = "null"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_NOT_INTEGER = "not_integer"


def decode_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload with surrounding white space removed."""
    return F.regexp_replace(payload.cast("string"), _EDGE_SPACE, "")


def decode_integer(payload: Column) -> Column:
    """The payload as a signed 64-bit integer, or NULL when it is not one.

    ``3.0``, ``1e3``, ``"5"``, ``abc``, empty, NULL and values beyond 64 bits
    give NULL; `` 7 `` gives 7.
    """
    text = decode_text(payload)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def integer_reject_reason(payload: Column) -> Column:
    """Why ``decode_integer`` gives NULL: ``null``, ``out_of_range`` or ``not_integer``."""
    text = decode_text(payload)
    return (
        F.when(payload.isNull(), F.lit(REASON_NULL))
        .when(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNull(), F.lit(REASON_OUT_OF_RANGE))
        .when(~text.rlike(INTEGER_PATTERN), F.lit(REASON_NOT_INTEGER))
    )


def encode_integer(value: Column) -> Column:
    """Decimal digits of an integer as UTF-8 bytes: 3 gives ``b"3"``."""
    return F.encode(value.cast("string"), "UTF-8")
