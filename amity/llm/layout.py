"""Positions and running totals inside groups of any size, without a task per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def running_start(rows: DataFrame, group: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the total ``amount`` of the rows before it in its group.

    The order inside a group is pseudo-random and the same on every run: by
    hash bucket of the ``order`` columns, then by those columns.  A group is
    spread over 4096 buckets; only one total per bucket is summed per group,
    so no task sees a whole group.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(_BUCKETS))).withColumn("_amount", amount)
    totals = rows.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_group"), F.col("_bucket").alias("_slice"),
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy("_group", "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_slice")))
            .withColumn(name, (F.col("_offset") + F.sum("_amount").over(inside) - F.col("_amount")).cast("bigint"))
            .drop("_bucket", "_amount", "_group", "_slice", "_offset"))
