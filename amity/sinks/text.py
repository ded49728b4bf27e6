"""Text sinks: formatted report lines written as a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, order_by: list | None = None) -> DataFrame:
    """Write the single string column of ``lines`` as text files under ``path``.

    Earlier output at ``path`` is replaced.  With ``order_by`` the rows are
    range-partitioned and sorted first, so reading the part files in name
    order gives the lines in that order.  Returns the folder read back.
    """
    frame = lines.orderBy(*order_by) if order_by else lines
    column = lines.columns[-1]
    frame.select(column).write.mode("overwrite").text(path)
    return read_lines(lines.sparkSession, path, column)


def read_lines(spark, path: str, column: str = "line") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)
