"""Declared schemas and readers for the six input tables.

Schemas are declared, never inferred, so a job reads exactly the columns it
names and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBER_LINKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(T.LongType())),
])

MEMBER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
])

REVIEW_RECORDS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

BUSINESS_LISTINGS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

SCHEMAS = {
    "member_links": MEMBER_LINKS,
    "member_profiles": MEMBER_PROFILES,
    "review_records": REVIEW_RECORDS,
    "business_listings": BUSINESS_LISTINGS,
    "landing_lines": LANDING_LINES,
    "places": PLACES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_links")


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profiles")


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_records")


def business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_listings")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")
