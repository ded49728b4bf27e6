"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def own_shuffle(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over the tasks without a key: the small side of a join on a skewed key.

    Adaptive execution splits a large partition of a join only if both sides
    are shuffled for that join.  An aggregate on the join key and the cached
    state of an earlier round are joined where they lie, which leaves a hot
    key of the other side in one task.  Dealt anew, they are shuffled for the
    join like the other side.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def matching(rows: DataFrame, keys: DataFrame, key: str, also: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, dealt over the tasks by ``key`` and ``also``.

    An aggregate by ``key`` and more would run where the join left its rows, and
    so keep adaptive execution from splitting a hot key.  Dealt anew by both
    columns, they are spread for the aggregate and the join can be split.
    """
    return rows.join(own_shuffle(keys), key, "left_semi").repartition(key, also)
