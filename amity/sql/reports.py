"""The SQL reports: one statement each, over tables and scores that it calls by name.

Besides the views of ``register_views`` and the functions of ``register_functions``, a
statement can read these table functions:

* ``char_overlap_scores()``: every pair of friends with the characters that their printed lists share;
* ``mutual_count_scores()``: the pairs of friends who list common ids, with their number;
* ``listings_in(pattern)``: the distinct listings whose address matches a regular expression;

and the reports made before it, under their view names ``amity_report_<name>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.plans import friends, reviews
from amity.sinks.tables import materialize, publish_view, replace_table
from amity.sql import statements as st
from amity.sql.functions import register_functions

REPORT_PREFIX = "amity_report_"

_TABLE_FUNCTIONS = {
    "char_overlap_scores()": ("user1 BIGINT, user2 BIGINT, char_overlap BIGINT", st.CHAR_OVERLAP_SCORES),
    "mutual_count_scores()": ("user1 BIGINT, user2 BIGINT, mutual_count BIGINT", st.MUTUAL_FRIEND_COUNTS),
    "listings_in(pattern STRING)": ("business_id STRING, address STRING, categories STRING", """
        SELECT DISTINCT business_id, address, categories FROM amity_in_business_listings WHERE address RLIKE pattern"""),
}

# The saved counts, each part of the table sorted by itself.
SAVED_COUNTS = st.RATING_COUNTS_SORTED_WITHIN_PARTITIONS

# Statements by report, in the order in which they run.  Users may pass others.
REPORTS = {
    "mutual_friend_char_overlap": """
        SELECT user1, user2, char_overlap, coalesce(mutual_count, 0) AS mutual_count
        FROM char_overlap_scores() LEFT JOIN mutual_count_scores() USING (user1, user2)""",
    "pair_char_profiles": """
        SELECT s.*, a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
               b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
        FROM amity_report_mutual_friend_char_overlap s
        JOIN amity_in_member_profiles a ON a.user_id = s.user1 JOIN amity_in_member_profiles b ON b.user_id = s.user2""",
    "business_rating_counts": """
        SELECT c.business_id, c.rating_count, l.address, l.categories
        FROM amity_business_counts_by_part c
        LEFT JOIN (SELECT DISTINCT business_id, address, categories FROM amity_in_business_listings) l ON l.business_id = c.business_id""",
    # An outer join would shuffle all reviews to find the businesses without any, which give the row of nulls.
    "area_user_ratings": r"""
        WITH area AS (SELECT DISTINCT business_id FROM listings_in(r'Palo Alto,+\s+CA'))
        SELECT user_id, rating FROM amity_in_review_records LEFT SEMI JOIN area USING (business_id)
        UNION
        SELECT NULL, NULL FROM area LEFT ANTI JOIN (SELECT DISTINCT business_id FROM amity_in_review_records) USING (business_id)""",
}

_COLUMNS = ("user1 bigint, user2 bigint, char_overlap bigint, mutual_count bigint, first_name1 string, last_name1 string, address1 string, "
            "first_name2 string, last_name2 string, address2 string, business_id string, rating_count bigint, address string, "
            "categories string, user_id string, rating double")


def register_table_functions(spark: SparkSession) -> None:
    """Register the table functions for this session; the input views must exist."""
    for signature, (columns, body) in _TABLE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE ({columns}) RETURN {body}")


def published_reports(spark: SparkSession, data_dir: str, reports: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Run each statement over the tables of ``data_dir`` and publish its rows as a view.

    The number of (reviewer, rating) combinations of each business is saved as
    the table ``amity_business_counts_by_part`` first.
    """
    st.register_views(spark, data_dir)
    register_functions(spark)
    register_table_functions(spark)
    replace_table(spark.sql(SAVED_COUNTS), config.table_name("business_counts_by_part"))
    return {name: publish_view(materialize(spark.sql(statement)), REPORT_PREFIX + name)
            for name, statement in (reports or REPORTS).items()}


SQL_REPORTS_SQL = f"""
WITH shared AS ({friends.MUTUAL_FRIEND_COUNTS_SQL})
SELECT report, user1, user2, char_overlap, mutual_count, first_name1, last_name1, address1, first_name2, last_name2, address2,
       business_id, rating_count, address, categories, user_id, rating
FROM (
  SELECT 'mutual_friend_char_overlap' AS report, a.*, coalesce(mutual_count, 0) AS mutual_count
  FROM ({friends.MUTUAL_FRIEND_CHAR_OVERLAP_SQL}) a LEFT JOIN shared USING (user1, user2)
  UNION ALL BY NAME
  SELECT 'pair_char_profiles' AS report, b.*, coalesce(mutual_count, 0) AS mutual_count
  FROM ({friends.PAIR_CHAR_PROFILES_SQL}) b LEFT JOIN shared USING (user1, user2)
  UNION ALL BY NAME SELECT 'business_rating_counts' AS report, * FROM ({reviews.BUSINESS_RATING_COUNTS_SQL}) c
  UNION ALL BY NAME SELECT 'area_user_ratings' AS report, * FROM ({reviews.AREA_USER_RATINGS_SQL}) d) t
"""


def sql_reports(spark: SparkSession, data_dir: str, reports: dict[str, str] | None = None) -> DataFrame:
    """All SQL reports in one table: ``report`` and the columns of all of them, null where a report lacks one."""
    empty = spark.createDataFrame([], _COLUMNS)
    found = published_reports(spark, data_dir, reports)
    rows = [empty.unionByName(df, allowMissingColumns=True).select(F.lit(name).alias("report"), *empty.columns) for name, df in found.items()]
    return reduce(DataFrame.union, rows)
