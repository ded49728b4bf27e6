"""Strict field parsing for delimited text, as column expressions.

Spark's own casts are lenient (``'+5'`` and ``' 5 '`` read as 5, ``'5d'`` as a
double), so ids are checked against a plain base-10 pattern first and cast
with ``try_cast`` so that 64-bit overflow becomes null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around ids and ratings: space, tab, carriage return, line feed.
ID_SPACE = "[ \\t\\r\\n]"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_space(col: Column) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(col, rf"\A{ID_SPACE}+|{ID_SPACE}+\z", "")


def strict_long(col: Column) -> Column:
    """A base-10 integer (optional leading minus, digits only) within 64 bits, else null."""
    text = trim_space(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(col: Column) -> Column:
    """A plain decimal number, else null."""
    text = trim_space(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def split_fields(col: Column, delimiter: str) -> Column:
    """Split at a literal delimiter and drop trailing empty fields.

    This is the Java ``String.split`` rule the feeds were written for: fields
    are cut left to right, then empty fields at the end are removed, so
    ``'a::b::::'`` gives ``[a, b]`` and ``'a::b:::'`` gives ``[a, b, :]``.
    """
    parts = F.split(col, _quote(delimiter), -1)
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(0)))
    return F.slice(parts, 1, F.coalesce(last_filled, F.lit(0)))


def field(parts: Column, position: int) -> Column:
    """1-based field of a split line; null past the end."""
    return F.get(parts, position - 1)


def _quote(delimiter: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
