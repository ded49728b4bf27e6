"""Review operators.

Review rows may be re-delivered copies (same review_id, all columns equal)
and one business may hold a large share of all rows.  Every aggregate here
is keyed so the hot business spreads: distinct counts are planned by Spark
as an aggregate on (business, value) before the per-business count, and
partial aggregation combines rows inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def valid_rating(col: Column) -> Column:
    """True for the ratings 1 to 5; null and other values (such as 0.0) are invalid."""
    return F.coalesce(col.isin(VALID_RATINGS), F.lit(False))


def unique_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per review_id, with the given columns or all.

    Copies share all columns, so distinct rows are distinct reviews.  Spark
    finds those in a hash table, where picking one row per id would sort.
    """
    return (reviews.select("review_id", *columns) if columns else reviews).distinct()


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """``(business_id, reviewer_count)``: exact distinct user_id per business."""
    return reviews.groupBy("business_id").agg(F.countDistinct("user_id").alias("reviewer_count"))


def reviewer_sketch_estimate(user_id: Column, lg_k: int) -> Column:
    """Estimated distinct reviewers from a mergeable HLL sketch with 2**lg_k buckets.

    The sketch is fed a 64-bit hash of the id rather than the text, so the
    empty-string reviewer counts like any other.  Small groups stay in the
    sketch's exact list mode; large ones have a relative standard error of
    about 1.04 / sqrt(2**lg_k).  Its size is fixed by ``lg_k`` however many
    reviewers a business has, and partial sketches merge before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(user_id), lg_k)).cast("double")


def approx_reviewers(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(business_id, reviewers_estimate)`` per business (about 0.8% error at lg_k=14)."""
    return reviews.groupBy("business_id").agg(
        reviewer_sketch_estimate(F.col("user_id"), lg_k).alias("reviewers_estimate"))


def rating_combinations(reviews: DataFrame) -> DataFrame:
    """``(business_id, rating_count)``: distinct (user_id, rating) per business, null rating one value."""
    return (reviews.select("business_id", "user_id", "rating").distinct()
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("rating_count")))


def top_reviewed(counts: DataFrame, k: int) -> DataFrame:
    """The k businesses with the highest reviewer_count, ties by ascending business_id."""
    return counts.orderBy(F.desc("reviewer_count"), F.asc("business_id")).limit(k)
