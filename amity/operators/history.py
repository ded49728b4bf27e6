"""Versions of a business's listing over the lines that delivered it.

Successive lines with the same address and categories are one version.  Which
version a line belongs to depends on all lines of the business before it, and
one business may hold a large share of the lines.  So lines are numbered
within stretches of the delivery, which bounds what a task sorts, and only one
row per business and stretch is put in order to continue the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.joins import own_shuffle

VERSION_COLUMNS = ["business_id", "version", "address", "categories", "first_line", "line_count", "next_line", "last_line"]


def _numbered(rows: DataFrame, stretch: int) -> DataFrame:
    """``rows`` with ``version``, and ``begins`` on the first row of each version.

    Versions of a business count on from its ``ended``.
    """
    place = F.struct("line_id", "address", "categories")
    within = Window.partitionBy("business_id", "stretch").orderBy("place")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("place").over(within)
    differs = ~(before["address"].eqNullSafe(F.col("address")) & before["categories"].eqNullSafe(F.col("categories")))
    rows = (rows.withColumn("stretch", F.floor(F.coalesce("line_id", F.lit(0)) / stretch)).withColumn("place", place)
            .withColumn("opens", F.row_number().over(within) == 1)
            .withColumn("changed", (~F.col("opens") & differs).cast("int")))
    stretches = rows.groupBy("business_id", "stretch").agg(
        F.min("place").alias("head"), F.max("place").alias("tail"), F.sum("changed").alias("changes"))
    in_turn = Window.partitionBy("business_id").orderBy("stretch")
    last = F.lag("tail").over(in_turn)
    same = last["address"].eqNullSafe(F.col("head.address")) & last["categories"].eqNullSafe(F.col("head.categories"))
    stretches = stretches.withColumn("fresh", (last.isNull() | ~same).cast("int")).select(
        "business_id", "stretch", "fresh", (F.sum(F.col("fresh") + F.col("changes")).over(in_turn) - F.col("changes")).alias("number"))
    return rows.withColumn("inside", F.sum("changed").over(so_far)).join(stretches, ["business_id", "stretch"]).withColumn(
        "version", F.col("ended") + F.col("number") + F.col("inside")).withColumn(
        "begins", F.when(F.col("opens"), F.col("fresh")).otherwise(F.col("changed")) == 1)


def extended_history(history: DataFrame | None, lines: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """``history`` continued by ``lines`` (``business_id``, ``address``, ``categories``, ``line_id``).

    One row per business and version: the text, its first and last line, the
    number of its lines, and ``next_line``, the first line of the version after
    it, which is null while it holds.  Versions that have ended stay as they
    are.  Lines up to the last one that the history has of a business were
    delivered before and are skipped, so the same delivery again changes
    nothing.  Lines without a number come first.
    """
    one = F.lit(1).cast("bigint")
    if history is None:
        rows = lines.select("business_id", "address", "categories", "line_id", F.col("line_id").alias("last_line"),
                            one.alias("line_count"), F.lit(0).cast("bigint").alias("ended"))
    else:
        holding = history.where("next_line IS NULL")
        known = own_shuffle(holding.select("business_id", F.coalesce("last_line", F.lit(-1)).alias("known"), (F.col("version") - 1).alias("ended")))
        fresh = lines.join(known, "business_id", "left").where("known IS NULL OR line_id > known")
        rows = fresh.select("business_id", "address", "categories", "line_id", F.col("line_id").alias("last_line"),
                            one.alias("line_count"), F.coalesce("ended", F.lit(0)).alias("ended")).union(
            holding.select("business_id", "address", "categories", "first_line", "last_line", "line_count", F.col("version") - 1))
    # The first line of a version also tells the version before it where that one ended.
    own = F.struct("version", "address", "categories", F.col("line_id").alias("first_line"), "last_line", "line_count",
                   F.lit(None).cast("bigint").alias("next_line"))
    none = [F.lit(None).cast(t).alias(c) for c, t in [("address", "string"), ("categories", "string"), ("first_line", "bigint"),
                                                      ("last_line", "bigint"), ("line_count", "bigint")]]
    ends = F.struct((F.col("version") - 1).alias("version"), *none, F.col("line_id").alias("next_line"))
    follows = F.col("begins") & (F.col("version") > F.col("ended") + 1)
    told = _numbered(rows, stretch).select("business_id", F.explode(F.when(follows, F.array(own, ends)).otherwise(F.array(own))).alias("v"))
    versions = told.select("business_id", "v.*").groupBy("business_id", "version").agg(
        F.max("address").alias("address"), F.max("categories").alias("categories"), F.min("first_line").alias("first_line"),
        F.sum("line_count").alias("line_count"), F.min("next_line").alias("next_line"), F.max("last_line").alias("last_line"))
    versions = versions.select(*VERSION_COLUMNS)
    return versions if history is None else history.where("next_line IS NOT NULL").select(*VERSION_COLUMNS).union(versions)
