"""Review and listing jobs over ``review_records`` and ``business_listings``.

Each job is ``job(spark, data_dir, ...)`` and returns its result after the
writes it owes.  The ``*_SQL`` constants state each result in DuckDB SQL over
views named after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.functions.text import rating_text, text_or_null
from amity.operators import graph as gr
from amity.operators import listings as ls
from amity.operators import reviews as rv
from amity.operators.joins import matching, own_shuffle
from amity.operators.ranking import top_k, top_k_per_group
from amity.operators.ratings import dense_ids
from amity.sinks.tables import append_new_keys, materialize, publish_view, replace_table
from amity.sinks.text import write_lines
from amity.sources.tables import business_listings, review_records

# The default area in RE2 syntax, with Java's \s spelled out (RE2's \s lacks the vertical tab).
AREA_SQL_PATTERN = "Palo Alto,+[ \\t\\n\\v\\f\\r]+CA"
AREA_MATCH = f"coalesce(regexp_matches(address, '{AREA_SQL_PATTERN}'), false)"

REVIEW_SQL = """
WITH uniq AS (SELECT * FROM review_records QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
dl AS (SELECT DISTINCT business_id, address, categories FROM business_listings),
rc AS (SELECT business_id, count(DISTINCT user_id) AS reviewer_count FROM review_records GROUP BY business_id)
"""


def _reviews(spark, data_dir):
    return review_records(spark, data_dir)


def _listings(spark, data_dir):
    return business_listings(spark, data_dir)


TOP_BUSINESSES_SQL = REVIEW_SQL + """
SELECT t.business_id, d.address, d.categories, t.reviewer_count
FROM (SELECT * FROM rc ORDER BY reviewer_count DESC, business_id LIMIT 10) t
JOIN dl d ON d.business_id = t.business_id
ORDER BY t.business_id
"""


def _top_business_rows(spark, data_dir, k):
    # The k kept rows are materialised, so the distinct count runs once for both uses;
    # they are also the bounded side: the listings are filtered by them.
    top = materialize(rv.top_reviewed(rv.distinct_reviewers(_reviews(spark, data_dir)), k))
    details = ls.distinct_listings(_listings(spark, data_dir).join(F.broadcast(top.select("business_id")),
                                                                   "business_id", "left_semi"))
    return details.join(F.broadcast(top), "business_id").select(
        "business_id", "address", "categories", "reviewer_count")


def top_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the most distinct reviewers, with their distinct listing rows, by id.

    The cut comes before the join, so a kept id without a listing gives no
    row and one with several listing rows gives several.
    """
    return _top_business_rows(spark, data_dir, k).orderBy("business_id", "address", "categories")


BUSINESS_RATING_COUNTS_SQL = REVIEW_SQL + """
SELECT c.business_id, c.rating_count, d.address, d.categories
FROM (SELECT business_id, count(*) AS rating_count
      FROM (SELECT DISTINCT business_id, user_id, rating FROM review_records) t GROUP BY business_id) c
LEFT JOIN dl d ON d.business_id = c.business_id
"""


def _rating_count_rows(counts: DataFrame, listings: DataFrame) -> DataFrame:
    return (counts.join(ls.distinct_listings(listings), "business_id", "left")
            .select("business_id", "rating_count", "address", "categories"))


def business_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed business, distinct (reviewer, rating) combinations, with listing details.

    The per-business counts are saved as a table (replaced, so a rerun after
    a stop succeeds) and the joined result is published as a global view.
    """
    counts = replace_table(rv.rating_combinations(_reviews(spark, data_dir)),
                           config.table_name("business_rating_counts"))
    result = _rating_count_rows(counts, _listings(spark, data_dir))
    return publish_view(result, config.table_name("business_rating_details"), global_view=True)


def sample_rating_counts(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Any n rows of the business rating counts, as a preview."""
    counts = rv.rating_combinations(_reviews(spark, data_dir))
    return _rating_count_rows(counts, _listings(spark, data_dir)).limit(n)


AREA_RATINGS_SQL = f"""
SELECT business_id, user_id, rating
FROM (SELECT DISTINCT b.business_id, b.address, b.categories, r.user_id, r.rating
      FROM business_listings b JOIN review_records r ON r.business_id = b.business_id
      WHERE {AREA_MATCH.replace('address', 'b.address')}) t
ORDER BY business_id
"""


def _area_rating_rows(spark, data_dir, pattern):
    listings = _listings(spark, data_dir)
    area = ls.area_listings(listings, pattern)
    # Reviews are cut to area businesses and de-duplicated before meeting the
    # listing rows: distinct (business, listing, user, rating) is the product
    # of the distinct listing rows and the distinct (business, user, rating).
    ids = area.select("business_id").distinct()
    reviews = (matching(_reviews(spark, data_dir), ids, "business_id", "user_id")
               .select("business_id", "user_id", "rating").distinct())
    return reviews.join(area, "business_id")


def area_ratings(spark: SparkSession, data_dir: str, pattern: str = ls.PALO_ALTO) -> DataFrame:
    """Reviewer and rating for each business in the area, in ascending business_id order.

    A business with two different matching listing rows repeats its rows.
    """
    return (_area_rating_rows(spark, data_dir, pattern)
            .orderBy("business_id", "user_id", "rating")
            .select("business_id", "user_id", "rating"))


AREA_USER_RATINGS_SQL = f"""
SELECT DISTINCT r.user_id, r.rating
FROM business_listings b LEFT JOIN review_records r ON r.business_id = b.business_id
WHERE {AREA_MATCH.replace('address', 'b.address')}
"""


def area_user_ratings(spark: SparkSession, data_dir: str, pattern: str = ls.PALO_ALTO) -> DataFrame:
    """Distinct (reviewer, rating) over all area businesses; (null, null) if one has no review.

    Published as a global view.
    """
    ids = ls.area_business_ids(_listings(spark, data_dir), pattern)
    reviews = _reviews(spark, data_dir)
    rated = reviews.join(own_shuffle(ids), "business_id", "left_semi").select("user_id", "rating")
    # Reviewed ids are de-duplicated (partially, inside each task) before the
    # anti-join, so a business holding many reviews sends one row per task.
    reviewed = reviews.select("business_id").distinct()
    unreviewed = ids.join(reviewed, "business_id", "left_anti").select(
        F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("double").alias("rating"))
    result = rated.unionByName(unreviewed).distinct()
    return publish_view(result, config.table_name("area_user_ratings"), global_view=True)


DISTINCT_REVIEWERS_SQL = REVIEW_SQL + "SELECT business_id, reviewer_count FROM rc"


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct reviewers of every reviewed business."""
    return rv.distinct_reviewers(_reviews(spark, data_dir))


DISTINCT_LISTINGS_SQL = "SELECT DISTINCT business_id, address, categories FROM business_listings"


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with verbatim repeats removed."""
    return ls.distinct_listings(_listings(spark, data_dir))


AREA_LISTINGS_SQL = f"SELECT DISTINCT business_id, address, categories FROM business_listings WHERE {AREA_MATCH}"


def area_listings(spark: SparkSession, data_dir: str, pattern: str = ls.PALO_ALTO) -> DataFrame:
    """Distinct listings whose address lies in the area."""
    return ls.area_listings(_listings(spark, data_dir), pattern)


LISTING_CONFLICTS_SQL = """
SELECT business_id, count(*) AS versions, sum(n) AS listing_rows
FROM (SELECT business_id, address, categories, count(*) AS n FROM business_listings GROUP BY ALL) t
GROUP BY business_id HAVING count(*) > 1
"""


def listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose listing rows disagree, with the number of versions and rows."""
    versions = _listings(spark, data_dir).groupBy("business_id", "address", "categories").agg(
        F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("listing_rows"))
            .where(F.col("versions") > 1))


BUSINESS_REVIEW_VOLUME_SQL = REVIEW_SQL + """
SELECT r.business_id, r.review_rows, u.reviews, rc.reviewer_count AS reviewers, u.null_ratings
FROM (SELECT business_id, count(*) AS review_rows FROM review_records GROUP BY business_id) r
JOIN (SELECT business_id, count(*) AS reviews, count(*) FILTER (WHERE rating IS NULL) AS null_ratings
      FROM uniq GROUP BY business_id) u ON u.business_id = r.business_id
JOIN rc ON rc.business_id = r.business_id
"""


def business_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: raw rows, distinct reviews, distinct reviewers, reviews without a rating."""
    per_review = (_reviews(spark, data_dir)
                  .groupBy("business_id", "review_id")
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("user_id").alias("user_id"),
                       F.max(F.col("rating").isNull().cast("int")).alias("no_rating")))
    return per_review.groupBy("business_id").agg(
        F.sum("copies").cast("bigint").alias("review_rows"),
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.sum("no_rating").cast("bigint").alias("null_ratings"))


ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(DISTINCT review_id) AS reviews, count(DISTINCT user_id) AS reviewers
FROM review_records WHERE business_id NOT IN (SELECT business_id FROM business_listings)
GROUP BY business_id
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed businesses without any listing, with their review and reviewer counts."""
    # Without a distinct the listings are shuffled for the join, so a hot business is split.
    listed = _listings(spark, data_dir).select("business_id")
    orphans = _reviews(spark, data_dir).join(listed, "business_id", "left_anti")
    return orphans.groupBy("business_id").agg(
        F.countDistinct("review_id").alias("reviews"), F.countDistinct("user_id").alias("reviewers"))


UNREVIEWED_LISTINGS_SQL = """
SELECT business_id, count(*) AS listing_rows FROM business_listings
WHERE business_id NOT IN (SELECT business_id FROM review_records) GROUP BY business_id
"""


def unreviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed businesses that were never reviewed, with their number of listing rows."""
    reviewed = _reviews(spark, data_dir).select("business_id").distinct()
    return (_listings(spark, data_dir).join(reviewed, "business_id", "left_anti")
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("listing_rows")))


REPEAT_REVIEWS_SQL = REVIEW_SQL + """
SELECT user_id, business_id, count(*) AS reviews, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM uniq GROUP BY user_id, business_id HAVING count(*) >= 2
"""


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who reviewed one business more than once, with the spread of their ratings."""
    return (rv.unique_reviews(_reviews(spark, data_dir))
            .groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("rating").alias("distinct_ratings"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
            .where(F.col("reviews") >= 2))


REVIEWER_ACTIVITY_SQL = REVIEW_SQL + """
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       avg(rating) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS mean_rating
FROM uniq GROUP BY user_id
"""


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct businesses, and the mean of its valid ratings."""
    return (rv.unique_reviews(_reviews(spark, data_dir))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.countDistinct("business_id").alias("businesses"),
                 F.avg(F.when(rv.valid_rating(F.col("rating")), F.col("rating"))).alias("mean_rating")))


TOP_REVIEWERS_SQL = """
SELECT row_number() OVER (ORDER BY businesses DESC, user_id) AS rank, user_id, businesses
FROM (SELECT user_id, count(DISTINCT business_id) AS businesses FROM review_records GROUP BY user_id) t
ORDER BY businesses DESC, user_id LIMIT 10
"""


def top_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k reviewers with the most distinct businesses, ties by ascending user_id."""
    counts = _reviews(spark, data_dir).groupBy("user_id").agg(F.countDistinct("business_id").alias("businesses"))
    return (top_k(counts, [F.desc("businesses"), F.asc("user_id")], k)
            .orderBy("rank").select("rank", "user_id", "businesses"))


BUSINESS_RATING_HISTOGRAM_SQL = REVIEW_SQL + """
SELECT business_id, rating, count(*) AS reviews FROM uniq GROUP BY business_id, rating
"""


def business_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business and rating value (null and invalid values kept), the number of reviews."""
    return (rv.unique_reviews(_reviews(spark, data_dir), "business_id", "rating")
            .groupBy("business_id", "rating").agg(F.count(F.lit(1)).alias("reviews")))


BUSINESS_RATING_AVERAGE_SQL = REVIEW_SQL + """
SELECT business_id, count(*) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS valid_reviews,
       avg(rating) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS mean_rating
FROM uniq GROUP BY business_id
"""


def business_rating_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed business, the number of valid ratings and their mean."""
    valid = F.when(rv.valid_rating(F.col("rating")), F.col("rating"))
    return (rv.unique_reviews(_reviews(spark, data_dir), "business_id", "rating")
            .groupBy("business_id")
            .agg(F.count(valid).alias("valid_reviews"), F.avg(valid).alias("mean_rating")))


CATEGORY_SQL = """
WITH cats AS (
  SELECT DISTINCT business_id, unnest(string_split(substr(categories, 6, length(categories) - 6), ', ')) AS category
  FROM business_listings
  WHERE categories LIKE 'List(%' AND categories LIKE '%)' AND length(categories) > 6),
rc AS (SELECT business_id, count(DISTINCT user_id) AS reviewer_count FROM review_records GROUP BY business_id)
"""

CATEGORY_BUSINESS_COUNTS_SQL = CATEGORY_SQL + """
SELECT c.category, count(DISTINCT c.business_id) AS businesses, count(DISTINCT r.user_id) AS reviewers
FROM cats c LEFT JOIN review_records r ON r.business_id = c.business_id
GROUP BY c.category
"""


def category_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing category: businesses carrying it and distinct reviewers of those businesses."""
    cats = ls.business_categories(_listings(spark, data_dir))
    pairs = _reviews(spark, data_dir).select("business_id", "user_id").distinct()
    reviewers = (cats.join(pairs, "business_id")
                 .groupBy("category").agg(F.countDistinct("user_id").alias("reviewers")))
    businesses = cats.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"))
    return (businesses.join(reviewers, "category", "left")
            .select("category", "businesses", F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers")))


TOP_BUSINESSES_PER_CATEGORY_SQL = CATEGORY_SQL + """
SELECT category, rank, business_id, reviewer_count FROM (
  SELECT c.category, c.business_id, r.reviewer_count,
         row_number() OVER (PARTITION BY c.category ORDER BY r.reviewer_count DESC, c.business_id) AS rank
  FROM cats c JOIN rc r ON r.business_id = c.business_id) t
WHERE rank <= 3
"""


def top_businesses_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each category, the k businesses with the most distinct reviewers."""
    cats = ls.business_categories(_listings(spark, data_dir))
    counts = rv.distinct_reviewers(_reviews(spark, data_dir))
    ranked = top_k_per_group(cats.join(counts, "business_id"), ["category"],
                             [F.desc("reviewer_count"), F.asc("business_id")], k)
    return ranked.select("category", "rank", "business_id", "reviewer_count")


AREA_TOP_BUSINESSES_SQL = REVIEW_SQL + f"""
SELECT row_number() OVER (ORDER BY reviewer_count DESC, business_id) AS rank, business_id, reviewer_count
FROM rc WHERE business_id IN (SELECT business_id FROM business_listings WHERE {AREA_MATCH})
ORDER BY reviewer_count DESC, business_id LIMIT 10
"""


def area_top_businesses(spark: SparkSession, data_dir: str, k: int = 10, pattern: str = ls.PALO_ALTO) -> DataFrame:
    """The k area businesses with the most distinct reviewers."""
    ids = ls.area_business_ids(_listings(spark, data_dir), pattern)
    reviews = matching(_reviews(spark, data_dir), ids, "business_id", "user_id")
    counts = rv.distinct_reviewers(reviews)
    return (top_k(counts, [F.desc("reviewer_count"), F.asc("business_id")], k)
            .orderBy("rank").select("rank", "business_id", "reviewer_count"))


REVIEW_QUALITY_ISSUES_SQL = REVIEW_SQL + """
SELECT review_id, CASE
    WHEN rating IS NULL THEN 'null_rating'
    WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
    WHEN regexp_matches(user_id, '^[ \\t\\n\\v\\f\\r]*$') THEN 'empty_user'
    WHEN business_id NOT IN (SELECT business_id FROM business_listings) THEN 'unknown_business'
  END AS issue
FROM uniq WHERE issue IS NOT NULL
"""


def review_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews a clean table should refuse, each with its first issue.

    Flagged reviews are written to a quarantine table and the rest to a
    clean review table; both are replaced on each run.
    """
    listed = own_shuffle(_listings(spark, data_dir).select("business_id").distinct().withColumn("listed", F.lit(True)))
    reviews = rv.unique_reviews(_reviews(spark, data_dir)).join(listed, "business_id", "left")
    issue = (F.when(F.col("rating").isNull(), "null_rating")
             .when(~rv.valid_rating(F.col("rating")), "bad_rating")
             .when(F.col("user_id").rlike(r"^\s*$"), "empty_user")
             .when(F.col("listed").isNull(), "unknown_business"))
    checked = reviews.withColumn("issue", issue).drop("listed")
    replace_table(checked.where(F.col("issue").isNull()).drop("issue"), config.table_name("clean_reviews"))
    flagged = replace_table(checked.where(F.col("issue").isNotNull()), config.table_name("review_quarantine"))
    return flagged.select("review_id", "issue")


APPROX_DISTINCT_REVIEWERS_SQL = None
APPROX_REVIEWER_TOTAL_SQL = None


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business from a fixed-size sketch (about 0.8% error)."""
    return rv.approx_reviewers(_reviews(spark, data_dir), lg_k=14)


def approx_reviewer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers in the whole table (about 0.4% error)."""
    return _reviews(spark, data_dir).agg(
        rv.reviewer_sketch_estimate(F.col("user_id"), 16).alias("reviewers_estimate"))


REVIEW_UPSERT_SQL = "SELECT review_id, user_id, business_id, rating FROM review_records QUALIFY row_number() OVER (PARTITION BY review_id) = 1"


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reviews into a table with one row per review_id, inserting only new ids.

    The target table belongs to the source folder, so each source keeps its
    own.  Rerunning, or resuming after a stop, neither loses nor doubles rows.
    """
    table = config.source_table_name("reviews", data_dir)
    return append_new_keys(_reviews(spark, data_dir), table, "review_id")


TOP_BUSINESS_REPORT_SQL = TOP_BUSINESSES_SQL.replace(
    "SELECT t.business_id, d.address, d.categories, t.reviewer_count",
    "SELECT '(' || t.business_id || ',' || coalesce(d.address, 'null') || ' ,' || coalesce(d.categories, 'null')"
    " || ',' || t.reviewer_count || ')' AS line").replace("ORDER BY t.business_id", "")


def top_business_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(id,address ,categories,count)`` lines of the top businesses, written in id order."""
    rows = _top_business_rows(spark, data_dir, k).select(
        "business_id",
        F.concat(F.lit("("), F.col("business_id"), F.lit(","), text_or_null(F.col("address")), F.lit(" ,"),
                 text_or_null(F.col("categories")), F.lit(","), F.col("reviewer_count").cast("string"),
                 F.lit(")")).alias("line"))
    rows = materialize(rows)
    write_lines(rows, config.output_dir(spark, "top_business_report"), order_by=["business_id", "line"])
    # An address may hold a line feed, so the rows are returned as computed, not as read back.
    return rows.select("line")


AREA_RATING_REPORT_SQL = f"""
SELECT user_id || ',' || CASE WHEN rating IS NULL THEN 'null' ELSE printf('%.1f', rating) END AS line
FROM (SELECT DISTINCT b.business_id, b.address, b.categories, r.user_id, r.rating
      FROM business_listings b JOIN review_records r ON r.business_id = b.business_id
      WHERE {AREA_MATCH.replace('address', 'b.address')}) t
"""


def area_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user,rating`` lines for area businesses, written as a text folder in business_id order."""
    rows = _area_rating_rows(spark, data_dir, ls.PALO_ALTO).select(
        "business_id", "user_id", "rating",
        F.concat(F.col("user_id"), F.lit(","), rating_text(F.col("rating"))).alias("line"))
    return write_lines(rows.select("business_id", "user_id", "rating", "line"),
                       config.output_dir(spark, "area_rating_report"),
                       order_by=["business_id", "user_id", "rating"])


AREA_RATING_SPREAD_SQL = f"""
WITH uniq AS (SELECT * FROM review_records QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
SELECT business_id, count(DISTINCT user_id) AS reviewers,
       count(*) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS valid_reviews,
       avg(rating) FILTER (WHERE rating IN (1, 2, 3, 4, 5)) AS mean_rating,
       count(*) FILTER (WHERE rating = 5) / nullif(count(*) FILTER (WHERE rating IN (1, 2, 3, 4, 5)), 0) AS five_star_share
FROM uniq WHERE business_id IN (SELECT business_id FROM business_listings WHERE {AREA_MATCH})
GROUP BY business_id
"""


def area_rating_spread(spark: SparkSession, data_dir: str, pattern: str = ls.PALO_ALTO) -> DataFrame:
    """Per area business: distinct reviewers, valid reviews, mean valid rating and five-star share.

    Reviews are the distinct review ids; the share is over valid ratings
    (1 to 5) and null when a business has none.
    """
    ids = ls.area_business_ids(_listings(spark, data_dir), pattern)
    reviews = rv.unique_reviews(matching(_reviews(spark, data_dir), ids, "business_id", "user_id"))
    valid = F.when(rv.valid_rating(F.col("rating")), F.col("rating"))
    return reviews.groupBy("business_id").agg(
        F.countDistinct("user_id").alias("reviewers"),
        F.count(valid).alias("valid_reviews"),
        F.avg(valid).alias("mean_rating"),
        (F.count(F.when(F.col("rating") == 5.0, 1)) / F.nullif(F.count(valid), F.lit(0))).alias("five_star_share"))


BUSINESSES_ALSO_REVIEWED_SQL = """
WITH br AS (SELECT DISTINCT business_id, user_id FROM review_records WHERE user_id <> ''),
shared AS (
  SELECT a.business_id, b.business_id AS other_business_id, count(*) AS shared_reviewers
  FROM br a JOIN br b ON b.user_id = a.user_id AND b.business_id <> a.business_id
  GROUP BY 1, 2)
SELECT business_id, other_business_id, shared_reviewers, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY shared_reviewers DESC, other_business_id) AS rank
  FROM shared) t
WHERE rank <= 10
"""


def businesses_also_reviewed(spark: SparkSession, data_dir: str, k: int = 10, heavy_degree: int = 1000) -> DataFrame:
    """Per business, the k other businesses sharing the most distinct reviewers.

    The "reviewers of this business also reviewed" list: ``shared_reviewers``
    counts the distinct known reviewers (the empty reviewer token is an
    unknown reviewer and is left out) of both businesses; ties break by the
    other business id.  Reviewers of more than ``heavy_degree`` businesses
    are never expanded into all pairs of their businesses; the exact counts
    come from ``common_neighbour_top_k``.
    """
    pairs = materialize(_reviews(spark, data_dir).where(F.col("user_id") != "")
                        .select("business_id", "user_id").distinct())
    # Numbered in the order of their ids, so that ties are broken alike.
    numbers = materialize(dense_ids(pairs, "business_id", "number"))
    numbered = materialize(pairs.join(own_shuffle(numbers), "business_id").select("number", F.col("user_id").alias("via")))
    top = gr.common_neighbour_top_k(numbered.withColumnRenamed("number", "user_id"), numbered.withColumnRenamed("number", "candidate_id"),
                                    None, k, heavy_degree)
    return (top.join(numbers.toDF("business_id", "user_id"), "user_id").join(numbers.toDF("other_business_id", "candidate_id"), "candidate_id")
            .select("business_id", "other_business_id", F.col("common_count").alias("shared_reviewers"), "rank"))
