"""Strict parsing of raw text fields.

Spark's casts trim spaces and accept forms such as ``+5``; ingest must not,
so integers are checked against a pattern before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_one_cr(col: Column | str) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.regexp_replace(_c(col), "\r\\z", "")


def strict_long(col: Column | str) -> Column:
    """An optional '-' then ASCII digits that fit a bigint; else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """An optional '-' then ASCII digits that fit an int; else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def utf8_or_null(col: Column | str) -> Column:
    """Bytes decoded as UTF-8 text, or null when they are not valid UTF-8."""
    text = _c(col).cast("string")
    return F.when(F.is_valid_utf8(text), text)
