"""Loaders for the four inputs delivered as plain text files, one record per line.

Each reads a file or folder with ``spark.read.text`` and applies the same
per-feed rules as the landing loaders: lines the rules reject are returned
apart, with their reason, instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.sources import landing as ld


def _lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    # Only line feeds end a line: a carriage return before one is part of the delivered text.
    return (spark.read.text(path, lineSep="\n")
            .select(F.monotonically_increasing_id().alias("line_id"), F.lit(feed).alias("feed"),
                    F.col("value").alias("line")))


def _load(spark: SparkSession, path: str, feed: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, path, feed)
    return ld.PARSERS[feed](ld.kept(lines, feed)), ld.quarantined(lines)


def load_adjacency_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``id<TAB>f1,f2,...`` lines -> (one friend set per member, rejected lines)."""
    lines = _lines(spark, path, "adjacency")
    sets = ld.friend_sets_from_links(ld.parse_adjacency(ld.kept(lines, "adjacency")))
    return sets, ld.quarantined(lines)


def load_profiles_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``id,first,last,address,...`` lines -> (profiles, rejected lines)."""
    return _load(spark, path, "profiles")


def load_reviews_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``review::user::business::rating`` lines -> (reviews, rejected lines)."""
    return _load(spark, path, "reviews")


def load_listings_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``business::address::categories`` lines -> (listings, rejected lines)."""
    return _load(spark, path, "listings")


def delivery_lines(spark: SparkSession, **paths: str) -> DataFrame:
    """``(line_id, feed, line)`` of a delivery in text files, one file or folder for each feed given by name.

    The lines are those of a landing table; ids are unique over all feeds.
    """
    feeds = [_lines(spark, path, feed).drop("line_id") for feed, path in paths.items()]
    lines = reduce(DataFrame.unionByName, feeds)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "feed", "line")
