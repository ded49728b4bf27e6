"""Jobs that load the raw landing feeds and account for their bad lines.

Every loader reads ``landing_lines`` with its declared schema, sets the lines
it drops aside in a quarantine table beside the loaded data, and returns the
parsed rows.  The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.operators.history import extended_history
from amity.sinks.tables import replace_table
from amity.sources import landing as ld
from amity.sources.tables import landing_lines


def _set_aside(spark: SparkSession, lines: DataFrame, feed: str) -> DataFrame:
    """Write the dropped lines of one feed to its quarantine table."""
    return replace_table(ld.quarantined(lines.where(F.col("feed") == feed)),
                         config.table_name(f"quarantine_{feed}"))


# DuckDB spellings of the parsing rules, shared by the statements below.
_TRIM = "trim({x}, ' ' || chr(9) || chr(13) || chr(10))"
_STRICT_LONG = ("CASE WHEN regexp_full_match(" + _TRIM + ", '-?[0-9]+') "
                "THEN TRY_CAST(" + _TRIM + " AS BIGINT) END")
_FIELDS = ("list_slice(string_split(line, '{d}'), 1, coalesce(list_max(list_transform(string_split(line, '{d}'), "
           "lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0))")
_ADJ = "string_split(regexp_replace(line, chr(9) || '+$', ''), chr(9))"
_REASON = f"""CASE
  WHEN feed NOT IN ('adjacency', 'profiles', 'reviews', 'listings') THEN 'unknown_feed'
  WHEN feed = 'adjacency' AND len({_ADJ}) <> 2 THEN 'field_count'
  WHEN feed = 'adjacency' AND ({_STRICT_LONG.format(x=_ADJ + '[1]')}) IS NULL THEN 'bad_id'
  WHEN feed = 'profiles' AND ({_STRICT_LONG.format(x=_FIELDS.format(d=',') + '[1]')}) IS NULL THEN 'bad_id'
  WHEN feed = 'reviews' AND len({_FIELDS.format(d='::')}) < 3 THEN 'field_count'
  WHEN feed = 'listings' AND coalesce({_FIELDS.format(d='::')}[1], '') = '' THEN 'field_count'
END"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, feed, line, reason FROM (SELECT *, {_REASON} AS reason FROM landing_lines) t
WHERE reason IS NOT NULL
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines their feed's loader drops, with the reason, written to a quarantine table."""
    return replace_table(ld.quarantined(landing_lines(spark, data_dir)), config.table_name("quarantine"))


LANDING_FEED_SUMMARY_SQL = f"""
SELECT feed, count(*) AS line_count, count(*) FILTER (WHERE reason IS NULL) AS loaded_count,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_count, count(DISTINCT line) AS distinct_lines
FROM (SELECT *, {_REASON} AS reason FROM landing_lines) t GROUP BY feed
"""


def landing_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: lines received, loaded, quarantined, and distinct line texts."""
    return ld.feed_summary(landing_lines(spark, data_dir))


_KEPT = f"(SELECT * FROM (SELECT *, {_REASON} AS reason FROM landing_lines) t WHERE feed = '{{feed}}' AND reason IS NULL)"

LOAD_ADJACENCY_SQL = f"""
SELECT user_id, coalesce(list_sort(list_distinct(list(friend_id))), []) AS friends
FROM (SELECT {_STRICT_LONG.format(x=_ADJ + '[1]')} AS user_id,
             unnest(CASE WHEN len(toks) = 0 THEN [NULL] ELSE toks END) AS friend_id
      FROM (SELECT line, list_filter(list_transform(string_split({_ADJ}[2], ','),
                   lambda t: {_STRICT_LONG.format(x='t')}), lambda v: v IS NOT NULL) AS toks
            FROM {_KEPT.format(feed='adjacency')} k) a) b
GROUP BY user_id
"""


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse adjacency lines into one friend set per member, written as a table keyed by user_id.

    Trailing tabs are removed, a line needs exactly two tab fields and a
    readable owner id; unreadable friend tokens are skipped; all lines of
    an owner merge.  Dropped lines go to the adjacency quarantine table.
    """
    lines = landing_lines(spark, data_dir)
    _set_aside(spark, lines, "adjacency")
    sets = ld.friend_sets_from_links(ld.parse_adjacency(ld.kept(lines, "adjacency")))
    return replace_table(sets, config.table_name("adjacency"), bucket_by="user_id")


LOAD_PROFILES_SQL = f"""
SELECT {_STRICT_LONG.format(x='p[1]')} AS user_id, p[2] AS first_name, p[3] AS last_name, p[4] AS address
FROM (SELECT {_FIELDS.format(d=',')} AS p FROM {_KEPT.format(feed='profiles')} k) t
"""


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse profile lines into typed profiles (first four fields); dropped lines set aside."""
    lines = landing_lines(spark, data_dir)
    _set_aside(spark, lines, "profiles")
    return ld.parse_profiles(ld.kept(lines, "profiles"))


_STRICT_DOUBLE = ("CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                  "THEN TRY_CAST(" + _TRIM + " AS DOUBLE) END")

LOAD_REVIEWS_SQL = f"""
SELECT p[1] AS review_id, p[2] AS user_id, p[3] AS business_id, {_STRICT_DOUBLE.format(x='p[4]')} AS rating
FROM (SELECT {_FIELDS.format(d='::')} AS p FROM {_KEPT.format(feed='reviews')} k) t
"""


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``::``-separated review lines into typed reviews; dropped lines set aside."""
    lines = landing_lines(spark, data_dir)
    _set_aside(spark, lines, "reviews")
    return ld.parse_reviews(ld.kept(lines, "reviews"))


LOAD_LISTINGS_SQL = f"""
SELECT p[1] AS business_id, p[2] AS address, p[3] AS categories
FROM (SELECT {_FIELDS.format(d='::')} AS p FROM {_KEPT.format(feed='listings')} k) t
"""


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``::``-separated listing lines, commas inside fields kept; dropped lines set aside."""
    lines = landing_lines(spark, data_dir)
    _set_aside(spark, lines, "listings")
    return ld.parse_listings(ld.kept(lines, "listings"))


LISTING_HISTORY_SQL = f"""
WITH loaded AS (
  SELECT line_id, p[1] AS business_id, p[2] AS address, p[3] AS categories
  FROM (SELECT line_id, {_FIELDS.format(d='::')} AS p FROM {_KEPT.format(feed='listings')} k) t),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(address) OVER w IS NOT DISTINCT FROM address
                  AND lag(categories) OVER w IS NOT DISTINCT FROM categories THEN 0 ELSE 1 END AS begins
  FROM loaded WINDOW w AS (PARTITION BY business_id ORDER BY line_id NULLS FIRST, address NULLS FIRST, categories NULLS FIRST)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY business_id ORDER BY line_id NULLS FIRST, address NULLS FIRST, categories NULLS FIRST
                              ROWS UNBOUNDED PRECEDING) AS version FROM marked),
versions AS (
  SELECT business_id, CAST(version AS BIGINT) AS version, min(address) AS address, min(categories) AS categories,
         min(line_id) AS first_line, count(*) AS line_count
  FROM numbered GROUP BY business_id, version)
SELECT *, lead(first_line) OVER (PARTITION BY business_id ORDER BY version) AS next_line FROM versions
"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each business's listing, with the lines between which it held.

    The history is a table of its own per source folder.  A later delivery
    continues it, and a delivery that it already holds changes nothing.
    """
    name = config.source_table_name("listing_history", data_dir)
    lines = ld.parse_listings(ld.kept(landing_lines(spark, data_dir), "listings"), "line_id")
    history = spark.table(name) if spark.catalog.tableExists(name) else None
    return replace_table(extended_history(history, lines), name).drop("last_line")
