"""Jobs over one whole delivery of the four raw feeds.

A delivery is one set of landing lines, from the landing table or from four
text files.  Loading it gives a folder of typed tables that every other job
can read as its data folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.plans import friends, landing, reviews
from amity.sources import landing as ld
from amity.sources.tables import landing_lines, table_path

TABLE_OF_FEED = {
    "adjacency": "member_links",
    "profiles": "member_profiles",
    "reviews": "review_records",
    "listings": "business_listings",
}
QUARANTINE = "quarantine"


def load_delivery(lines: DataFrame, folder: str) -> None:
    """Write the four tables of a delivery, and the lines that no loader keeps, under ``folder``.

    The delivered lines are read once and dealt out by feed; each table is then
    parsed from its own lines.  ``quarantine`` holds the dropped lines with the
    reason.  ``folder`` must be new; nothing in it is replaced.
    """
    route = F.when(F.col("reason").isNull(), F.col("feed")).otherwise(QUARANTINE)
    ld.classify(lines).withColumn("route", route).write.partitionBy("route").parquet(f"{folder}/lines")
    spark = lines.sparkSession
    dealt = spark.read.schema("line_id long, feed string, line string, reason string, route string").parquet(f"{folder}/lines")
    for feed, table in TABLE_OF_FEED.items():
        ld.PARSERS[feed](dealt.where(F.col("route") == feed)).write.parquet(table_path(folder, table))
    dealt.where(F.col("route") == QUARANTINE).drop("route").write.parquet(table_path(folder, QUARANTINE))


def delivery_reports(lines: DataFrame, folder: str) -> DataFrame:
    """``(report, line)``: the four text reports of a delivery, which is loaded into ``folder`` first.

    Each report is also written as a text folder of its own.  Mutual friends
    are counted once for the two reports that need them.
    """
    spark = lines.sparkSession
    load_delivery(lines, folder)
    counts = friends.mutual_friend_counts(spark, folder)
    reports = {
        "mutual_friend_report": friends.mutual_friend_report(spark, folder, counts),
        "top_pairs_report": friends.top_pairs_report(spark, folder, counts=counts),
        "top_business_report": reviews.top_business_report(spark, folder),
        "area_rating_report": reviews.area_rating_report(spark, folder),
    }
    return reduce(DataFrame.union, [rows.select(F.lit(name).alias("report"), "line") for name, rows in reports.items()])


FEED_REPORTS_SQL = f"""
WITH member_links AS ({landing.LOAD_ADJACENCY_SQL}), member_profiles AS ({landing.LOAD_PROFILES_SQL}),
review_records AS ({landing.LOAD_REVIEWS_SQL}), business_listings AS ({landing.LOAD_LISTINGS_SQL})
SELECT 'mutual_friend_report' AS report, line FROM ({friends.MUTUAL_FRIEND_REPORT_SQL}) a
UNION ALL SELECT 'top_pairs_report', line FROM ({friends.TOP_PAIRS_REPORT_SQL}) b
UNION ALL SELECT 'top_business_report', line FROM ({reviews.TOP_BUSINESS_REPORT_SQL}) c
UNION ALL SELECT 'area_rating_report', line FROM ({reviews.AREA_RATING_REPORT_SQL}) d
"""


def feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four text reports straight from the raw lines of ``landing_lines``."""
    return delivery_reports(landing_lines(spark, data_dir), config.output_dir(spark, f"delivery-{uuid.uuid4().hex}"))
