"""Loaders for the four raw text feeds and the quarantine of unreadable lines.

A landing line is ``(line_id, feed, line)``.  Each feed has one rule for
which lines it can load (``rejection``) and one parser for the lines it
keeps; both are column expressions, so parsing runs inside whole-stage code
generation and every line is handled by the task that read it.

Feed formats (no header, quoting or escaping):

* ``adjacency``: ``id<TAB>f1,f2,...``
* ``profiles``:  ``id,first,last,address[,city,state,zip]``
* ``reviews``:   ``review::user::business::rating``
* ``listings``:  ``business::address::categories`` (fields may hold commas)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.parsing import field, split_fields, strict_double, strict_long

FEEDS = ["adjacency", "profiles", "reviews", "listings"]

FIELD_COUNT = "field_count"
BAD_ID = "bad_id"
UNKNOWN_FEED = "unknown_feed"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _adjacency_fields(line: Column) -> Column:
    # A plain $ would also match before a final carriage return.
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def rejection(feed: Column, line: Column) -> Column:
    """Why a line cannot be loaded by its feed's loader; null when it can.

    A wrong number of fields wins over an unreadable id.
    """
    adjacency = _adjacency_fields(line)
    profiles = split_fields(line, ",")
    reviews = split_fields(line, "::")
    listings = split_fields(line, "::")
    return (F.when(~feed.isin(FEEDS) | feed.isNull(), F.lit(UNKNOWN_FEED))
            .when((feed == "adjacency") & (F.size(adjacency) != 2), F.lit(FIELD_COUNT))
            .when((feed == "adjacency") & strict_long(field(adjacency, 1)).isNull(), F.lit(BAD_ID))
            .when((feed == "profiles") & strict_long(field(profiles, 1)).isNull(), F.lit(BAD_ID))
            .when((feed == "reviews") & (F.size(reviews) < 3), F.lit(FIELD_COUNT))
            .when((feed == "listings") & (F.coalesce(field(listings, 1), F.lit("")) == ""), F.lit(FIELD_COUNT)))


def classify(lines: DataFrame) -> DataFrame:
    """Landing lines with a ``reason`` column (null for lines their loader keeps)."""
    return lines.withColumn("reason", rejection(F.col("feed"), F.col("line")))


def quarantined(lines: DataFrame) -> DataFrame:
    """``(line_id, feed, line, reason)`` of the lines their loader drops."""
    return classify(lines).where(F.col("reason").isNotNull()).select("line_id", "feed", "line", "reason")


def kept(lines: DataFrame, feed: str) -> DataFrame:
    """The lines of one feed that its loader keeps."""
    return classify(lines.where(F.col("feed") == feed)).where(F.col("reason").isNull())


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``(user_id, friends)`` per kept adjacency line; unreadable friend tokens skipped."""
    parts = _adjacency_fields(F.col("line"))
    tokens = F.filter(F.transform(F.split(field(parts, 2), ",", -1), strict_long), lambda x: x.isNotNull())
    return lines.select(strict_long(field(parts, 1)).alias("user_id"), tokens.alias("friends"))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` links of kept adjacency lines.

    A line that yields no readable friend still yields its owner, with a
    null friend, so that the owner is not lost.
    """
    return parse_adjacency_lines(lines).select("user_id", F.explode_outer("friends").alias("friend_id"))


def friend_sets_from_links(links: DataFrame) -> DataFrame:
    """``(user_id, friends)``: ascending distinct friend ids per owner, empty when none."""
    return links.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))


def parse_profiles(lines: DataFrame) -> DataFrame:
    """``(user_id, first_name, last_name, address)``: the first four comma fields."""
    parts = split_fields(F.col("line"), ",")
    return lines.select(strict_long(field(parts, 1)).alias("user_id"),
                        field(parts, 2).alias("first_name"),
                        field(parts, 3).alias("last_name"),
                        field(parts, 4).alias("address"))


def parse_reviews(lines: DataFrame) -> DataFrame:
    """``(review_id, user_id, business_id, rating)``; an unreadable rating is null."""
    parts = split_fields(F.col("line"), "::")
    return lines.select(field(parts, 1).alias("review_id"),
                        field(parts, 2).alias("user_id"),
                        field(parts, 3).alias("business_id"),
                        strict_double(field(parts, 4)).alias("rating"))


def parse_listings(lines: DataFrame, *also: str) -> DataFrame:
    """``(business_id, address, categories)``: fields kept exactly, commas included; then the columns ``also``."""
    parts = split_fields(F.col("line"), "::")
    return lines.select(field(parts, 1).alias("business_id"),
                        field(parts, 2).alias("address"),
                        field(parts, 3).alias("categories"), *also)


PARSERS = {
    "adjacency": parse_adjacency_lines,
    "profiles": parse_profiles,
    "reviews": parse_reviews,
    "listings": parse_listings,
}


def feed_summary(lines: DataFrame) -> DataFrame:
    """Per feed: lines received, loaded and quarantined, and distinct line texts."""
    return (classify(lines).groupBy("feed")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded_count"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined_count"),
                 F.countDistinct("line").alias("distinct_lines")))
