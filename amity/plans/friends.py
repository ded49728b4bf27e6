"""Friend-graph jobs over ``member_links`` and ``member_profiles``.

Each job is ``job(spark, data_dir, ...)``: it reads the tables of one data
folder with their declared schemas, runs as one lazy plan, performs the
writes the job owes (tables, views, text folders) and returns the result.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import config
from amity.functions.text import list_text
from amity.operators import friends as fr
from amity.operators import profiles as pr
from amity.operators.joins import own_shuffle
from amity.operators.ranking import global_rank, top_k
from amity.sinks.tables import materialize, publish_view, replace_table
from amity.sinks.text import write_lines
from amity.sources.tables import member_links, member_profiles

# Listed sets as distinct links, and the friend pairs, in DuckDB SQL.
GRAPH_SQL = """
WITH links AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM member_links) t WHERE f IS NOT NULL),
mem AS (SELECT DISTINCT user_id FROM member_links),
pairs AS (
  SELECT a.user_id AS user1, a.friend_id AS user2
  FROM links a JOIN links b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
  WHERE a.user_id < a.friend_id),
counts AS (
  SELECT p.user1, p.user2, count(*) AS mutual_count
  FROM pairs p JOIN links a ON a.user_id = p.user1
  JOIN links b ON b.user_id = p.user2 AND b.friend_id = a.friend_id
  GROUP BY p.user1, p.user2),
fdeg AS (
  SELECT u AS user_id, count(*) AS friend_count
  FROM (SELECT user1 AS u FROM pairs UNION ALL SELECT user2 FROM pairs) t GROUP BY u)
"""


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed sets, written once to the checkpoint folder.

    Pair finding, degrees and both sides of the shared-friend join all read
    these links; materialising them once replaces four explode-and-shuffle
    passes over ``member_links`` with one pass and four column scans.
    """
    return materialize(fr.listed_links(member_links(spark, data_dir)))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    links = _links(spark, data_dir)
    return fr.count_shared(fr.oriented_pairs(links), links)


MUTUAL_FRIEND_COUNTS_SQL = GRAPH_SQL + "SELECT user1, user2, mutual_count FROM counts"


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of friends, how many ids both list; pairs sharing none are left out.

    The pairs are written as a table, replaced on each run, so a rerun after
    a stop ends with the same table.
    """
    return replace_table(_counts(spark, data_dir), config.table_name("mutual_friend_counts"))


MUTUAL_FRIEND_CHAR_OVERLAP_SQL = GRAPH_SQL + """,
texts AS (
  SELECT user_id, 'List(' || string_agg(CAST(friend_id AS VARCHAR), ', ' ORDER BY friend_id) || ')' AS t
  FROM links GROUP BY user_id)
SELECT p.user1, p.user2,
       CAST((SELECT sum(least(length(a.t) - length(replace(a.t, c, '')), length(b.t) - length(replace(b.t, c, ''))))
             FROM unnest(string_split('List(), -0123456789', '')) AS ch(c)) AS BIGINT) AS char_overlap
FROM pairs p JOIN texts a ON a.user_id = p.user1 JOIN texts b ON b.user_id = p.user2
"""


def char_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.pair_char_overlap(_links(spark, data_dir))


def mutual_friend_char_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters shared by the printed friend lists of each friend pair.

    This is the score the SQL form of the mutual-friend job computed: it
    printed each list as ``List(a, b)`` and intersected the characters.  It
    keeps pairs without a mutual friend.  Published as a session view.
    """
    return publish_view(char_overlap_scores(spark, data_dir), config.table_name("mutual_friend_char_overlap"))


TOP_MUTUAL_PAIRS_SQL = GRAPH_SQL + """,
prof AS (
  SELECT user_id, first_name, last_name, address FROM member_profiles
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name DESC NULLS LAST,
                             last_name DESC NULLS LAST, address DESC NULLS LAST) = 1),
top AS (SELECT * FROM counts ORDER BY mutual_count DESC, user1, user2 LIMIT 20)
SELECT t.user1, t.user2, t.mutual_count,
       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
FROM top t LEFT JOIN prof a ON a.user_id = t.user1 LEFT JOIN prof b ON b.user_id = t.user2
ORDER BY t.mutual_count DESC, t.user1, t.user2
"""


def _top_pairs(spark: SparkSession, data_dir: str, k: int, counts: DataFrame | None = None) -> DataFrame:
    order = [F.desc("mutual_count"), F.asc("user1"), F.asc("user2")]
    # The k pairs are kept (k rows), so the count is computed once for both uses below.
    top = materialize(top_k(counts or _counts(spark, data_dir), order, k))
    # Only the 2k profile ids of the top pairs are looked up: the profiles are
    # semi-joined to the k pairs (a side bounded by k) before choosing a row.
    ids = top.select(F.explode(F.array("user1", "user2")).alias("user_id"))
    chosen = pr.best_profile(member_profiles(spark, data_dir).join(F.broadcast(ids), "user_id", "left_semi"))
    # At most 2k chosen profiles: a side whose size the parameter bounds.
    return (top.join(F.broadcast(pr.side(chosen, "user1", "1")), "user1", "left")
            .join(F.broadcast(pr.side(chosen, "user2", "2")), "user2", "left"))


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k friend pairs with the most mutual friends, with both members' names and addresses.

    Ties are broken by the smaller ids.  A member without a profile gets
    nulls; one with several gets its greatest (first, last, address).
    """
    return (_top_pairs(spark, data_dir, k)
            .orderBy("rank")
            .select("user1", "user2", "mutual_count", *_PAIR_PROFILE_COLUMNS))


_PAIR_PROFILE_COLUMNS = ["first_name1", "last_name1", "address1", "first_name2", "last_name2", "address2"]

PAIR_PROFILES_SQL = GRAPH_SQL + """
SELECT c.user1, c.user2, c.mutual_count,
       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
FROM counts c JOIN member_profiles a ON a.user_id = c.user1 JOIN member_profiles b ON b.user_id = c.user2
"""


def pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with mutual friends and both members' profiles (inner joins).

    A member with several profile rows multiplies the pair; a member without
    one drops it.  The profile rows are saved as a table (replaced on each
    run) and the result is published as a global view.
    """
    stored = replace_table(member_profiles(spark, data_dir).select("user_id", *pr.NAME_FIELDS),
                           config.table_name("member_profiles"))
    result = (_counts(spark, data_dir)
              .join(pr.side(stored, "user1", "1"), "user1")
              .join(pr.side(stored, "user2", "2"), "user2")
              .select("user1", "user2", "mutual_count", *_PAIR_PROFILE_COLUMNS))
    return publish_view(result, config.table_name("pair_profiles"), global_view=True)


PAIR_PROFILES_LEFT_SQL = GRAPH_SQL + """
SELECT c.user1, c.user2, c.mutual_count,
       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
FROM counts c LEFT JOIN member_profiles a ON a.user_id = c.user1 LEFT JOIN member_profiles b ON b.user_id = c.user2
"""


def pair_profiles_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with mutual friends and both profiles, keeping pairs that lack one."""
    profiles = member_profiles(spark, data_dir)
    return (_counts(spark, data_dir)
            .join(pr.side(profiles, "user1", "1"), "user1", "left")
            .join(pr.side(profiles, "user2", "2"), "user2", "left")
            .select("user1", "user2", "mutual_count", *_PAIR_PROFILE_COLUMNS))


PAIR_CHAR_PROFILES_SQL = GRAPH_SQL + """,
texts AS (
  SELECT user_id, 'List(' || string_agg(CAST(friend_id AS VARCHAR), ', ' ORDER BY friend_id) || ')' AS t
  FROM links GROUP BY user_id),
scores AS (
  SELECT p.user1, p.user2,
         CAST((SELECT sum(least(length(a.t) - length(replace(a.t, c, '')), length(b.t) - length(replace(b.t, c, ''))))
               FROM unnest(string_split('List(), -0123456789', '')) AS ch(c)) AS BIGINT) AS char_overlap
  FROM pairs p JOIN texts a ON a.user_id = p.user1 JOIN texts b ON b.user_id = p.user2)
SELECT s.user1, s.user2, s.char_overlap,
       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,
       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2
FROM scores s JOIN member_profiles a ON a.user_id = s.user1 JOIN member_profiles b ON b.user_id = s.user2
"""


def pair_char_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friend pair's character-overlap score with both profiles; published as a global view."""
    profiles = member_profiles(spark, data_dir)
    result = (char_overlap_scores(spark, data_dir)
              .join(pr.side(profiles, "user1", "1"), "user1")
              .join(pr.side(profiles, "user2", "2"), "user2")
              .select("user1", "user2", "char_overlap", *_PAIR_PROFILE_COLUMNS))
    return publish_view(result, config.table_name("pair_char_profiles"), global_view=True)


MERGE_FRIEND_LISTS_SQL = """
SELECT user_id, coalesce(list_sort(list_distinct(flatten(list(friends)))), []) AS friends
FROM member_links GROUP BY user_id
"""


def merge_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, ascending friend set per member, as a table keyed by user_id.

    The table belongs to the source folder and is stored bucketed on
    user_id.  Every run merges all rows of the source and replaces the table
    once the new one is complete, so a rerun, or a restart after a stop, ends
    with exactly one row per member of the source.
    """
    table = config.source_table_name("friend_sets", data_dir)
    return replace_table(fr.friend_sets(member_links(spark, data_dir)), table, bucket_by="user_id")


MUTUAL_FRIEND_LISTS_SQL = GRAPH_SQL + """
SELECT p.user1, p.user2, list_sort(list(a.friend_id)) AS mutual_friends
FROM pairs p JOIN links a ON a.user_id = p.user1
JOIN links b ON b.user_id = p.user2 AND b.friend_id = a.friend_id
GROUP BY p.user1, p.user2
"""


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each friend pair, the shared ids themselves (ascending); pairs sharing none are left out."""
    links = _links(spark, data_dir)
    return fr.mutual_lists(fr.oriented_pairs(links), links)


RECIPROCAL_PAIRS_SQL = GRAPH_SQL + "SELECT user1, user2 FROM pairs"


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of members who list each other, shared friends or not."""
    return fr.friend_pairs(_links(spark, data_dir))


ONE_WAY_LINKS_SQL = GRAPH_SQL + """
SELECT l.user_id, l.friend_id, l.friend_id IN (SELECT user_id FROM mem) AS friend_has_row
FROM links l
WHERE l.user_id <> l.friend_id
  AND NOT EXISTS (SELECT 1 FROM links r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
"""


def one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links listed in one direction only, and whether the listed id owns a row."""
    ml = member_links(spark, data_dir)
    links = _links(spark, data_dir)
    reverse = links.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    owners = own_shuffle(fr.members(ml).select(F.col("user_id").alias("friend_id"), F.lit(True).alias("friend_has_row")))
    return (links.where(F.col("user_id") != F.col("friend_id"))
            .join(reverse, ["user_id", "friend_id"], "left_anti")
            .join(owners, "friend_id", "left")
            .select("user_id", "friend_id", F.coalesce("friend_has_row", F.lit(False)).alias("friend_has_row")))


MULTISET_MUTUAL_COUNTS_SQL = GRAPH_SQL + """,
mult AS (
  SELECT user_id, f AS friend_id, count(*) AS times
  FROM (SELECT user_id, unnest(friends) AS f FROM member_links) t WHERE f IS NOT NULL GROUP BY 1, 2)
SELECT p.user1, p.user2, CAST(sum(least(a.times, b.times)) AS BIGINT) AS mutual_count
FROM pairs p JOIN mult a ON a.user_id = p.user1 JOIN mult b ON b.user_id = p.user2 AND b.friend_id = a.friend_id
GROUP BY p.user1, p.user2
"""


def multiset_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual counts that keep repeated list entries: sum over ids of the smaller repeat count."""
    multiplicities = materialize(fr.link_multiplicities(member_links(spark, data_dir)))
    # One row per (member, id): the listed links are its first two columns.
    return fr.multiset_mutual_counts(multiplicities)


MUTUAL_FRIEND_REPORT_SQL = GRAPH_SQL + """
SELECT '(' || user1 || ',' || user2 || ')' || chr(9) || mutual_count AS line FROM counts
"""


def mutual_friend_report(spark: SparkSession, data_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """``(user1,user2)<TAB>count`` per pair with mutual friends, written as a text folder.

    ``counts`` are the pairs' mutual-friend counts, if they are known already.
    """
    lines = (counts or _counts(spark, data_dir)).select(
        F.format_string("(%d,%d)\t%d", "user1", "user2", "mutual_count").alias("line"))
    return write_lines(lines, config.output_dir(spark, "mutual_friend_report"))


FRIEND_LIST_TEXT_SQL = """
SELECT user_id,
       'List(' || coalesce(array_to_string(list_sort(list_distinct(flatten(list(friends)))), ', '), '') || ')' AS friends_text
FROM member_links GROUP BY user_id
"""


def friend_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's merged friend set printed as ``List(a, b, c)``."""
    sets = fr.friend_sets(member_links(spark, data_dir))
    return sets.select("user_id", list_text(F.col("friends")).alias("friends_text"))


MUTUAL_PAIRS_RANKED_SQL = GRAPH_SQL + """
SELECT user1, user2, mutual_count,
       row_number() OVER (ORDER BY mutual_count DESC, user1, user2) AS rank
FROM counts ORDER BY rank
"""


def mutual_pairs_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs with mutual friends, numbered 1..n by count (desc), then user1, user2."""
    order = [F.desc("mutual_count"), F.asc("user1"), F.asc("user2")]
    return global_rank(_counts(spark, data_dir), order).orderBy("rank")


MUTUAL_COUNT_HISTOGRAM_SQL = GRAPH_SQL + """
SELECT coalesce(c.mutual_count, 0) AS mutual_count, count(*) AS pair_count
FROM pairs p LEFT JOIN counts c ON c.user1 = p.user1 AND c.user2 = p.user2
GROUP BY 1
"""


def mutual_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many friend pairs share each number of mutual friends, 0 included."""
    links = _links(spark, data_dir)
    oriented = fr.oriented_pairs(links)
    counts = fr.with_zero_counts(oriented.select("user1", "user2"), fr.count_shared(oriented, links))
    return counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pair_count"))


MEMBER_DEGREES_SQL = GRAPH_SQL + """,
flags AS (
  SELECT l.user_id, l.friend_id,
         EXISTS (SELECT 1 FROM links r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id) AS back
  FROM links l)
SELECT m.user_id,
       count(f.friend_id) AS listed_count,
       count(f.friend_id) FILTER (WHERE f.back AND f.friend_id <> m.user_id) AS friend_count,
       count(f.friend_id) FILTER (WHERE NOT f.back AND f.friend_id <> m.user_id) AS one_way_count
FROM mem m LEFT JOIN flags f ON f.user_id = m.user_id
GROUP BY m.user_id
"""


def _link_flags(links: DataFrame) -> DataFrame:
    """Links with ``back``: whether the listed id lists the owner too."""
    reverse = links.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"),
                           F.lit(True).alias("back"))
    return links.join(reverse, ["user_id", "friend_id"], "left").select(
        "user_id", "friend_id", F.coalesce("back", F.lit(False)).alias("back"))


def member_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: ids listed, mutual friendships, and links not listed back."""
    ml = member_links(spark, data_dir)
    flags = _link_flags(_links(spark, data_dir))
    not_self = F.col("friend_id") != F.col("user_id")
    per_member = flags.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed_count"),
        F.count(F.when(F.col("back") & not_self, 1)).alias("friend_count"),
        F.count(F.when(~F.col("back") & not_self, 1)).alias("one_way_count"))
    return (fr.members(ml).join(per_member, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("listed_count", "friend_count", "one_way_count")]))


DEGREE_HISTOGRAM_SQL = GRAPH_SQL + """
SELECT coalesce(d.friend_count, 0) AS friend_count, count(*) AS members
FROM mem m LEFT JOIN fdeg d ON d.user_id = m.user_id GROUP BY 1
"""


def _member_friend_counts(ml: DataFrame) -> DataFrame:
    degrees = fr.friend_degrees(fr.friend_pairs(fr.listed_links(ml)))
    return (fr.members(ml).join(degrees, "user_id", "left")
            .select("user_id", F.coalesce("friend_count", F.lit(0)).cast("bigint").alias("friend_count")))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members have each number of friends, 0 included."""
    counts = _member_friend_counts(member_links(spark, data_dir))
    return counts.groupBy("friend_count").agg(F.count(F.lit(1)).alias("members"))


FRIEND_LIST_ANOMALIES_SQL = GRAPH_SQL + """,
rowstats AS (
  SELECT user_id, count(*) AS row_count, count(*) FILTER (WHERE friends IS NULL) AS null_lists,
         sum(coalesce(len(list_filter(friends, lambda x: x IS NOT NULL)), 0)) AS entries
  FROM member_links GROUP BY user_id),
linkstats AS (
  SELECT l.user_id, count(*) AS distinct_ids, bool_or(l.friend_id = l.user_id) AS self_listed,
         count(*) FILTER (WHERE l.friend_id NOT IN (SELECT user_id FROM mem)) AS unknown_ids
  FROM links l GROUP BY l.user_id)
SELECT r.user_id, r.row_count, r.null_lists,
       CAST(r.entries - coalesce(s.distinct_ids, 0) AS BIGINT) AS repeated_entries,
       coalesce(s.self_listed, false) AS self_listed, coalesce(s.unknown_ids, 0) AS unknown_ids
FROM rowstats r LEFT JOIN linkstats s ON s.user_id = r.user_id
"""


def friend_list_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the defects of its rows: splits, null lists, repeats, self-links, unknown ids."""
    ml = member_links(spark, data_dir)
    rows = ml.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("friends").isNull(), 1)).alias("null_lists"),
        F.sum(F.coalesce(F.size(F.filter("friends", lambda x: x.isNotNull())), F.lit(0))).alias("entries"))
    owners = own_shuffle(fr.members(ml).select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known")))
    per_link = (fr.listed_links(ml).join(owners, "friend_id", "left")
                .groupBy("user_id").agg(
                    F.count(F.lit(1)).alias("distinct_ids"),
                    F.max(F.col("friend_id") == F.col("user_id")).alias("self_listed"),
                    F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_ids")))
    return (rows.join(per_link, "user_id", "left")
            .select("user_id", "row_count", "null_lists",
                    (F.col("entries") - F.coalesce("distinct_ids", F.lit(0))).cast("bigint").alias("repeated_entries"),
                    F.coalesce("self_listed", F.lit(False)).alias("self_listed"),
                    F.coalesce("unknown_ids", F.lit(0)).cast("bigint").alias("unknown_ids")))


MUTUAL_FRIENDS_OF_MEMBER_SQL = GRAPH_SQL + """
SELECT CASE WHEN p.user1 = 1 THEN p.user2 ELSE p.user1 END AS friend_id,
       coalesce(c.mutual_count, 0) AS mutual_count
FROM pairs p LEFT JOIN counts c ON c.user1 = p.user1 AND c.user2 = p.user2
WHERE p.user1 = 1 OR p.user2 = 1
"""


def mutual_friends_of_member(spark: SparkSession, data_dir: str, member: int = 1) -> DataFrame:
    """For one member, each of its friends with the number of ids both list (0 included).

    Rows are picked before their lists are taken apart: the member's own,
    those that list it, and its friends'.
    """
    rows = member_links(spark, data_dir)
    own = fr.listed_links(rows.where(F.col("user_id") == member)).select("friend_id")
    listing_back = rows.where(F.array_contains("friends", member)).select(F.col("user_id").alias("friend_id")).distinct()
    friends = own.join(listing_back, "friend_id", "left_semi").where(F.col("friend_id") != member)
    friend_rows = fr.listed_links(rows.join(friends.select(F.col("friend_id").alias("user_id")), "user_id", "left_semi"))
    shared = (friend_rows.join(own, "friend_id", "left_semi")
              .groupBy(F.col("user_id").alias("friend_id")).agg(F.count(F.lit(1)).alias("mutual_count")))
    return (friends.join(shared, "friend_id", "left")
            .select("friend_id", F.coalesce("mutual_count", F.lit(0)).cast("bigint").alias("mutual_count")))


PROFILE_DIMENSION_SQL = """
SELECT user_id, first_name, last_name, address, city, state, zip, profile_rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS profile_rows FROM member_profiles) t
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, zip DESC NULLS LAST) = 1
"""


def profile_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per member, chosen the same way on every run, written as a table keyed by user_id."""
    dim = pr.best_profile(member_profiles(spark, data_dir), pr.PROFILE_FIELDS)
    return replace_table(dim, config.table_name("profile_dimension"), bucket_by="user_id")


MEMBERS_WITHOUT_PROFILE_SQL = GRAPH_SQL + """
SELECT m.user_id, coalesce(d.friend_count, 0) AS friend_count
FROM mem m LEFT JOIN fdeg d ON d.user_id = m.user_id
WHERE m.user_id NOT IN (SELECT user_id FROM member_profiles)
"""


def members_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with no profile row, with their number of friends."""
    counts = _member_friend_counts(member_links(spark, data_dir))
    return counts.join(member_profiles(spark, data_dir).select("user_id"), "user_id", "left_anti")


TOP_PAIRS_REPORT_SQL = TOP_MUTUAL_PAIRS_SQL.replace(
    "SELECT t.user1, t.user2, t.mutual_count,\n"
    "       a.first_name AS first_name1, a.last_name AS last_name1, a.address AS address1,\n"
    "       b.first_name AS first_name2, b.last_name AS last_name2, b.address AS address2\n",
    "SELECT row_number() OVER (ORDER BY t.mutual_count DESC, t.user1, t.user2) AS rank,\n"
    "       'count: ' || t.mutual_count || ' (' || t.user1 || ',' || t.user2 || ')    user1: ' || t.user1\n"
    "       || '  details :' || coalesce(a.first_name, 'null') || ' ' || coalesce(a.last_name, 'null') || ', '\n"
    "       || coalesce(a.address, 'null') || '  user2: ' || t.user2 || '   details : '\n"
    "       || coalesce(b.first_name, 'null') || ' ' || coalesce(b.last_name, 'null') || ', '\n"
    "       || coalesce(b.address, 'null') AS line\n")


def _details(suffix: str):
    def text(c):
        return F.coalesce(F.col(c + suffix), F.lit("null"))
    return F.concat(text("first_name"), F.lit(" "), text("last_name"), F.lit(", "), text("address"))


def top_pairs_report(spark: SparkSession, data_dir: str, k: int = 20, counts: DataFrame | None = None) -> DataFrame:
    """The top pairs as printed lines, written in rank order as a text folder.

    Template: ``count: C (A,B)    user1: A  details :L1  user2: B   details : L2``
    with L = ``first last, address`` and ``null`` for anything missing.
    ``counts`` are the pairs' mutual-friend counts, if they are known already.
    """
    rows = _top_pairs(spark, data_dir, k, counts).select(
        "rank",
        F.concat(F.lit("count: "), F.col("mutual_count").cast("string"),
                 F.lit(" ("), F.col("user1").cast("string"), F.lit(","), F.col("user2").cast("string"),
                 F.lit(")    user1: "), F.col("user1").cast("string"),
                 F.lit("  details :"), _details("1"),
                 F.lit("  user2: "), F.col("user2").cast("string"),
                 F.lit("   details : "), _details("2")).alias("line"))
    stored = replace_table(rows, config.table_name("top_pairs_report"))
    write_lines(stored.select("rank", "line"), config.output_dir(spark, "top_pairs_report"), order_by=["rank"])
    return stored.orderBy("rank")


FRIEND_PAIR_SIMILARITY_SQL = GRAPH_SQL + """,
deg AS (SELECT user_id, count(*) AS listed FROM links GROUP BY user_id)
SELECT p.user1, p.user2, coalesce(c.mutual_count, 0) AS mutual_count,
       coalesce(c.mutual_count, 0) / (a.listed + b.listed - coalesce(c.mutual_count, 0)) AS jaccard
FROM pairs p LEFT JOIN counts c ON c.user1 = p.user1 AND c.user2 = p.user2
JOIN deg a ON a.user_id = p.user1 JOIN deg b ON b.user_id = p.user2
"""


def friend_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the two listed sets of every friend pair.

    |F(u) ∩ F(v)| / |F(u) ∪ F(v)|, from the mutual count and the two list
    sizes, so no list is ever materialised; pairs sharing nothing score 0.
    """
    links = _links(spark, data_dir)
    oriented = fr.oriented_pairs(links)
    counts = fr.with_zero_counts(oriented.select("user1", "user2"), fr.count_shared(oriented, links))
    sizes = fr.listed_degrees(links)
    s1 = sizes.select(F.col("user_id").alias("user1"), F.col("degree").alias("listed1"))
    s2 = sizes.select(F.col("user_id").alias("user2"), F.col("degree").alias("listed2"))
    union = F.col("listed1") + F.col("listed2") - F.col("mutual_count")
    return (counts.join(own_shuffle(s1), "user1").join(own_shuffle(s2), "user2")
            .select("user1", "user2", "mutual_count", (F.col("mutual_count") / union).alias("jaccard")))
