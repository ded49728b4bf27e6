"""Printed forms: list text and the report line templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose counts make up the printed form of an id list:
# the ten digits and the minus sign (the wrapper and separators are handled apart).
DIGITS = "0123456789"


def list_text(ids: Column) -> Column:
    """``List(a, b, c)`` with the ids in ascending order, ``List()`` when empty."""
    return F.concat(F.lit("List("), F.array_join(F.transform(F.array_sort(ids), lambda x: x.cast("string")), ", "), F.lit(")"))


def char_count(text: Column, ch: str) -> Column:
    """How often one character occurs in a string."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def text_or_null(col: Column) -> Column:
    """A value printed as text, ``null`` when missing."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def rating_text(col: Column) -> Column:
    """A rating printed with one digit after the point (``5.0``), ``null`` when missing."""
    return F.when(col.isNull(), F.lit("null")).otherwise(F.format_string("%.1f", col))
