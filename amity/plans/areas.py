"""Jobs that compare cities by the businesses whose addresses name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.operators import listings as ls
from amity.operators import places as pl
from amity.operators import reviews as rv
from amity.operators.joins import own_shuffle
from amity.sinks.tables import append_new_keys, materialize
from amity.sources.tables import business_listings, places, review_records

# Businesses by place: every place is looked for in every address.
IN_PLACE_SQL = """
WITH towns AS (SELECT DISTINCT city, state FROM places WHERE city <> '' AND state <> ''),
named AS (
  SELECT DISTINCT l.business_id, l.address, t.city, t.state
  FROM (SELECT DISTINCT business_id, address FROM business_listings) l
  JOIN towns t ON contains(l.address, t.city) AND regexp_matches(
    l.address, regexp_escape(t.city) || ',+[ \\t\\n\\v\\f\\r]+' || regexp_escape(t.state))),
in_place AS (
  SELECT DISTINCT business_id, city, state
  FROM (SELECT *, max(length(city)) OVER (PARTITION BY business_id, address) AS longest FROM named) t
  WHERE length(city) = longest)
"""

AREA_COMPARISON_SQL = IN_PLACE_SQL + """,
uniq AS (SELECT DISTINCT review_id, user_id, business_id, rating FROM review_records)
SELECT p.city, p.state, count(DISTINCT p.business_id) AS businesses, count(DISTINCT r.user_id) AS reviewers,
       avg(r.rating) FILTER (WHERE r.rating IN (1, 2, 3, 4, 5)) AS mean_rating
FROM in_place p LEFT JOIN uniq r ON r.business_id = p.business_id GROUP BY p.city, p.state
"""


def area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, distinct reviewers and mean valid rating of each city that listing addresses name.

    A place with a business but no review has 0 reviewers and no mean.
    """
    in_place = materialize(pl.named_places(business_listings(spark, data_dir), pl.distinct_places(places(spark, data_dir))))
    reviews = review_records(spark, data_dir)
    valid = rv.unique_reviews(reviews, "business_id", "rating").where(rv.valid_rating(F.col("rating")))
    rated = valid.groupBy("business_id").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings"))
    sums = in_place.join(rated, "business_id", "left").groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("businesses"), (F.sum("total") / F.sum("ratings")).alias("mean_rating"))
    reviewers = (reviews.select("business_id", "user_id").distinct().join(own_shuffle(in_place), "business_id")
                 .groupBy("city", "state").agg(F.countDistinct("user_id").alias("reviewers")))
    return sums.join(reviewers, ["city", "state"], "left").select(
        "city", "state", "businesses", F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers"), "mean_rating")


CITY_CATEGORY_REVIEWERS_SQL = IN_PLACE_SQL + """,
carried AS (
  SELECT DISTINCT business_id, unnest(string_split(categories[6:-2], ', ')) AS category
  FROM business_listings WHERE categories LIKE 'List(%)' AND categories <> 'List()'),
grouped AS (
  SELECT business_id, city, state, category FROM in_place JOIN carried USING (business_id)
  UNION SELECT business_id, city, state, NULL FROM in_place
  UNION SELECT business_id, NULL, NULL, category FROM carried
  UNION SELECT business_id, NULL, NULL, NULL FROM business_listings)
SELECT g.city, g.state, g.category, count(DISTINCT g.business_id) AS businesses, count(DISTINCT r.user_id) AS reviewers
FROM grouped g LEFT JOIN review_records r ON r.business_id = g.business_id GROUP BY g.city, g.state, g.category
"""


# Pairs of a reviewer and a group that one task merges, on average.
_TASK_PAIRS = 500_000


def stored_reviewer_sets(reviews: DataFrame, table: str) -> DataFrame:
    """``(business_id, user_id)``: every business's set of reviewers, kept in ``table``; new ones are added to it."""
    return append_new_keys(reviews.select("business_id", "user_id").distinct(), table, "business_id", "user_id")


def reviewers_by_group(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``(city, state, category, businesses, reviewers)``: distinct businesses and reviewers of each group.

    ``groups`` names the groups of each business.  Sets of reviewers are merged, not
    added up, so someone who reviewed several businesses of a group counts once.

    All groups of a reviewer meet in one task, where repeats drop out; only one count
    per task and group goes on.  There are as many tasks as the pairs of reviewers and
    groups need, and the pairs carry a group's number instead of its names.
    """
    names = ["city", "state", "category"]
    numbered = materialize(groups.groupBy(*names).agg(F.countDistinct("business_id").alias("businesses"))
                           .withColumn("group", F.monotonically_increasing_id()))
    # Totals have nulls for what they cover.
    named = own_shuffle(numbered.select("group", *[F.col(c).alias(f"_{c}") for c in names]))
    memberships = materialize(groups.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
                              .groupBy("business_id").agg(F.collect_set("group").alias("groups")))
    pairs = (sets.groupBy("business_id").count().join(memberships, "business_id")
             .agg(F.sum(F.col("count") * F.size("groups"))).first()[0] or 0)
    tasks = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // _TASK_PAIRS))
    # An inner join, whose hot businesses can be split; groups without a reviewer come back at the end.
    # A reviewer takes along the list of a business's groups, so the shuffle sorts one row per review, not one per group.
    reviewed = sets.join(own_shuffle(memberships), "business_id").select("user_id", "groups").repartition(tasks, "user_id")
    reviewers = reviewed.select("user_id", F.explode("groups").alias("group")).distinct().groupBy("group").agg(F.count("user_id").alias("reviewers"))
    return numbered.join(reviewers, "group", "left").select(*names, "businesses", F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers"))


def city_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and distinct reviewers of each category in each city, with exact totals.

    A total has null for what it covers: the category, the place, or all
    three.  The sets of reviewers are stored once for this source; all counts
    come from them, and a later run only adds what is new.
    """
    listings = business_listings(spark, data_dir)
    sets = stored_reviewer_sets(review_records(spark, data_dir), config.source_table_name("business_reviewers", data_dir))
    in_place = materialize(pl.named_places(listings, pl.distinct_places(places(spark, data_dir))))
    carried = ls.business_categories(listings)
    none = F.lit(None).cast("string")
    columns = ["business_id", "city", "state", "category"]
    groups = (in_place.join(carried, "business_id").select(*columns)
              .union(in_place.select("business_id", "city", "state", none))
              .union(carried.select("business_id", none, none, "category"))
              .union(listings.select("business_id", none, none, none).distinct()))
    return reviewers_by_group(groups, sets)
