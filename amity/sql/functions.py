"""SQL functions, defined in SQL so that Spark inlines them into the plan (no Python)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Characters shared by two strings, counted with repeats: for each distinct
# character of x, the smaller of its counts in x and y.
CHAR_OVERLAP = """
CREATE OR REPLACE TEMPORARY FUNCTION char_overlap(x STRING, y STRING) RETURNS BIGINT
RETURN aggregate(array_distinct(split(x, '')), 0L,
                 (n, c) -> n + least(length(x) - length(replace(x, c, '')), length(y) - length(replace(y, c, ''))))
"""

# How often one character occurs in a string.
CHAR_COUNT = """
CREATE OR REPLACE TEMPORARY FUNCTION char_count(x STRING, c STRING) RETURNS BIGINT
RETURN CAST(length(x) - length(replace(x, c, '')) AS BIGINT)
"""

# Number of ids two friend lists share, each id counted once.
MUTUAL_COUNT = """
CREATE OR REPLACE TEMPORARY FUNCTION mutual_count(a ARRAY<BIGINT>, b ARRAY<BIGINT>) RETURNS BIGINT
RETURN CAST(size(array_intersect(a, b)) AS BIGINT)
"""

# Printed form of a friend list: List(a, b, c) in ascending order.
LIST_TEXT = """
CREATE OR REPLACE TEMPORARY FUNCTION list_text(a ARRAY<BIGINT>) RETURNS STRING
RETURN concat('List(', array_join(transform(array_sort(a), x -> CAST(x AS STRING)), ', '), ')')
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``char_overlap``, ``char_count``, ``mutual_count`` and ``list_text`` for this session."""
    for statement in (CHAR_OVERLAP, CHAR_COUNT, MUTUAL_COUNT, LIST_TEXT):
        spark.sql(statement)
