"""The jobs as Spark SQL over the registered views.

The statements use the names given by ``register_views`` (prefixed so they
cannot collide with other tables in the session) and the functions of
``register_functions``.  Like the DataFrame jobs in ``amity.plans`` they
keep the friend graph as a table of links: a pair's shared friends are
found by walking the links of its lower-degree member and probing the other
member's links with a semi-join, and the character score is computed from
per-member character counts.  No statement builds a member's whole list, so
a hub's list is never copied onto each of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.sources.tables import read_table
from amity.sql.functions import register_functions

VIEW_PREFIX = "amity_in_"
INPUTS = ["member_links", "member_profiles", "review_records", "business_listings", "landing_lines"]


def register_views(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Name the input tables of ``data_dir`` as session views; returns table -> view name."""
    names = {}
    for table in INPUTS:
        view = VIEW_PREFIX + table
        read_table(spark, data_dir, table).createOrReplaceTempView(view)
        names[table] = view
    return names


_GRAPH = """
WITH links AS (
  SELECT DISTINCT user_id, friend_id
  FROM amity_in_member_links LATERAL VIEW explode(friends) t AS friend_id
  WHERE friend_id IS NOT NULL),
pairs AS (
  SELECT least(user_id, friend_id) AS user1, greatest(user_id, friend_id) AS user2
  FROM links GROUP BY 1, 2 HAVING count(*) = 2)
"""

# Shared friends of each pair, walked from the end with fewer listed ids.  The other end's
# links are hashed, not sorted with the walked ones: a partition of them must fit in a task's memory.
# Walked links are by far the most rows here, so they carry both ends of their pair and nothing else.
_COUNTS = """,
degrees AS (SELECT user_id, count(*) AS degree FROM links GROUP BY user_id),
oriented AS (
  SELECT CASE WHEN d1.degree < d2.degree OR (d1.degree = d2.degree AND p.user1 < p.user2)
              THEN p.user1 ELSE p.user2 END AS pivot,
         CASE WHEN d1.degree < d2.degree OR (d1.degree = d2.degree AND p.user1 < p.user2)
              THEN p.user2 ELSE p.user1 END AS other
  FROM pairs p JOIN degrees d1 ON d1.user_id = p.user1 JOIN degrees d2 ON d2.user_id = p.user2),
shared AS (
  SELECT o.pivot, o.other, a.friend_id
  FROM oriented o JOIN links a ON a.user_id = o.pivot),
counts AS (
  SELECT /*+ SHUFFLE_HASH(b) */ least(s.pivot, s.other) AS user1, greatest(s.pivot, s.other) AS user2, count(*) AS mutual_count
  FROM shared s LEFT SEMI JOIN links b ON b.user_id = s.other AND b.friend_id = s.friend_id
  GROUP BY 1, 2)
"""

# Friend pairs with their mutual-friend count (pairs sharing none left out).
MUTUAL_FRIEND_COUNTS = _GRAPH + _COUNTS + """
SELECT user1, user2, mutual_count FROM counts
"""

# Friend pairs scored by the characters their printed lists List(a, b) share:
# the wrapper gives 6, each separator ', ' one comma and one space, and the
# rest is, per digit and the minus sign, the smaller of the two counts.
CHAR_OVERLAP_SCORES = _GRAPH + """,
profiles AS (
  SELECT user_id, count(*) AS ids,
         sum(char_count(CAST(friend_id AS STRING), '-')) AS c_minus,
         sum(char_count(CAST(friend_id AS STRING), '0')) AS c0,
         sum(char_count(CAST(friend_id AS STRING), '1')) AS c1,
         sum(char_count(CAST(friend_id AS STRING), '2')) AS c2,
         sum(char_count(CAST(friend_id AS STRING), '3')) AS c3,
         sum(char_count(CAST(friend_id AS STRING), '4')) AS c4,
         sum(char_count(CAST(friend_id AS STRING), '5')) AS c5,
         sum(char_count(CAST(friend_id AS STRING), '6')) AS c6,
         sum(char_count(CAST(friend_id AS STRING), '7')) AS c7,
         sum(char_count(CAST(friend_id AS STRING), '8')) AS c8,
         sum(char_count(CAST(friend_id AS STRING), '9')) AS c9
  FROM links GROUP BY user_id)
SELECT p.user1, p.user2,
       CAST(6 + 2 * least(greatest(a.ids - 1, 0), greatest(b.ids - 1, 0)) + least(a.c_minus, b.c_minus)
       + least(a.c0, b.c0)
       + least(a.c1, b.c1)
       + least(a.c2, b.c2)
       + least(a.c3, b.c3)
       + least(a.c4, b.c4)
       + least(a.c5, b.c5)
       + least(a.c6, b.c6)
       + least(a.c7, b.c7)
       + least(a.c8, b.c8)
       + least(a.c9, b.c9) AS BIGINT) AS char_overlap
FROM pairs p JOIN profiles a ON a.user_id = p.user1 JOIN profiles b ON b.user_id = p.user2
"""

# Every pair with mutual friends and both profiles, pairs lacking one dropped.
PAIR_PROFILES = _GRAPH + _COUNTS + """
SELECT c.user1, c.user2, c.mutual_count,
       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
FROM counts c JOIN amity_in_member_profiles a ON a.user_id = c.user1
JOIN amity_in_member_profiles b ON b.user_id = c.user2
"""

# Per reviewed business, distinct (reviewer, rating) combinations with listing details.
BUSINESS_RATING_COUNTS = """
WITH counts AS (
  SELECT business_id, count(user_id) AS rating_count
  FROM (SELECT DISTINCT business_id, user_id, rating FROM amity_in_review_records) t
  GROUP BY business_id)
SELECT c.business_id, c.rating_count, l.address, l.categories
FROM counts c LEFT JOIN (SELECT DISTINCT business_id, address, categories FROM amity_in_business_listings) l
  ON l.business_id = c.business_id
"""

# Distinct (reviewer, rating) over the businesses of an area; {pattern} is a Java regular expression.
AREA_USER_RATINGS = """
SELECT DISTINCT r.user_id, r.rating
FROM amity_in_business_listings b LEFT JOIN amity_in_review_records r ON r.business_id = b.business_id
WHERE b.address RLIKE {pattern}
"""

# Businesses by number of (reviewer, rating) combinations, ordered within each partition only.
RATING_COUNTS_SORTED_WITHIN_PARTITIONS = """
SELECT business_id, count(user_id) AS rating_count
FROM (SELECT DISTINCT business_id, user_id, rating FROM amity_in_review_records) t
GROUP BY business_id SORT BY rating_count DESC
"""


def run(spark: SparkSession, data_dir: str, statement: str, **params: str) -> DataFrame:
    """Register the views and functions, then run one statement."""
    register_views(spark, data_dir)
    register_functions(spark)
    return spark.sql(statement.format(**params) if params else statement)


def area_user_ratings(spark: SparkSession, data_dir: str, pattern: str = r"Palo Alto,+\s+CA") -> DataFrame:
    """The area statement with its pattern passed as a bound literal, so backslashes survive."""
    register_views(spark, data_dir)
    return spark.sql(AREA_USER_RATINGS.format(pattern=":pattern"), args={"pattern": pattern})
