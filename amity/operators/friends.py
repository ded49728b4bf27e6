"""Friend-graph operators over edge lists.

The graph is kept as a relation of links ``(user_id, friend_id)`` rather than
as one array per member: an array per member would copy a hub's whole list
onto every one of its edges, moving the sum of the squared degrees through
the shuffle.  On edge lists every step is a hash join or a hash aggregate
whose keys spread a hub's links across tasks, and the one place that must
meet two neighbour sets (counting what a pair shares) walks the neighbours of
the pair's lower-degree end only, so its work is the sum over pairs of the
smaller degree (Suri and Vassilvitskii, WWW 2011), not the sum of squares.

Terms used throughout:

* a *member* is an id that owns at least one ``member_links`` row;
* ``F(u)``, the *listed set*, is the distinct non-null ids over all of u's rows;
* u and v are *friends* when u != v, v in F(u) and u in F(v).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.text import DIGITS, char_count
from amity.operators.joins import own_shuffle


def members(member_links: DataFrame) -> DataFrame:
    """``(user_id)``: every id that owns a row."""
    return member_links.select("user_id").distinct()


def listed_links(member_links: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: the listed sets F(u) as distinct links.

    Null and empty lists add nothing; repeats and splits over rows collapse.
    The shuffle is keyed on both columns, so a hub's links spread over tasks.
    """
    return (member_links
            .select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id").isNotNull())
            .distinct())


def link_multiplicities(member_links: DataFrame) -> DataFrame:
    """``(user_id, friend_id, times)``: how often each id occurs over all of u's rows."""
    return (member_links
            .select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id").isNotNull())
            .groupBy("user_id", "friend_id")
            .agg(F.count(F.lit(1)).alias("times")))


def friend_sets(member_links: DataFrame) -> DataFrame:
    """``(user_id, friends)``: one ascending array of F(u) per member, empty when none."""
    return (member_links
            .select("user_id", F.explode_outer("friends").alias("friend_id"))
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_set("friend_id")).alias("friends")))


def listed_degrees(links: DataFrame) -> DataFrame:
    """``(user_id, degree)``: |F(u)| for members listing at least one id."""
    return links.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def friend_pairs(links: DataFrame) -> DataFrame:
    """``(user1, user2)``, user1 < user2: the unordered pairs of friends.

    A link and its reverse meet in one group keyed by the ordered pair, so
    one aggregation finds the reciprocal links without a self-join.  A
    self-link is alone in its group (links are distinct), so it never counts
    as two directions; leaving it unfiltered keeps this plan's input
    identical to the other uses of ``links``, so Spark reuses one shuffle.
    """
    return (links
            .groupBy(F.least("user_id", "friend_id").alias("user1"),
                     F.greatest("user_id", "friend_id").alias("user2"))
            .agg(F.count(F.lit(1)).alias("directions"))
            .where(F.col("directions") == 2)
            .select("user1", "user2"))


def friend_adjacency(pairs: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: both directions of every friend pair."""
    return (pairs.select(F.col("user1").alias("user_id"), F.col("user2").alias("friend_id"))
            .unionByName(pairs.select(F.col("user2").alias("user_id"), F.col("user1").alias("friend_id"))))


def friend_degrees(pairs: DataFrame) -> DataFrame:
    """``(user_id, friend_count)`` for members with at least one friend."""
    return (pairs.select(F.explode(F.array("user1", "user2")).alias("user_id"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("friend_count")))


def orient_pairs(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add ``pivot`` (the end with the smaller (degree, id)) and ``other`` to each pair."""
    d1 = degrees.select(F.col("user_id").alias("user1"), F.col("degree").alias("degree1"))
    d2 = degrees.select(F.col("user_id").alias("user2"), F.col("degree").alias("degree2"))
    pivot_first = (F.col("degree1") < F.col("degree2")) | (
        (F.col("degree1") == F.col("degree2")) & (F.col("user1") < F.col("user2")))
    return (pairs.join(d1, "user1").join(d2, "user2")
            .select("user1", "user2",
                    F.when(pivot_first, F.col("user1")).otherwise(F.col("user2")).alias("pivot"),
                    F.when(pivot_first, F.col("user2")).otherwise(F.col("user1")).alias("other")))


def oriented_pairs(links: DataFrame) -> DataFrame:
    """``(user1, user2, pivot, other)``: the friend pairs, each with its lower-(degree, id) end as pivot.

    Each link carries its owner's degree |F(u)| into the aggregation that
    finds the pairs, so one group sees both ends' degrees and the pivot is
    chosen there, without joining the degrees to the pairs twice.
    """
    tagged = links.join(own_shuffle(listed_degrees(links)), "user_id")
    forward = F.col("user_id") < F.col("friend_id")
    backward = F.col("user_id") > F.col("friend_id")
    pairs = (tagged
             .groupBy(F.least("user_id", "friend_id").alias("user1"),
                      F.greatest("user_id", "friend_id").alias("user2"))
             .agg(F.count(F.lit(1)).alias("directions"),
                  F.max(F.when(forward, F.col("degree"))).alias("degree1"),
                  F.max(F.when(backward, F.col("degree"))).alias("degree2"))
             .where(F.col("directions") == 2))
    pivot_first = F.col("degree1") <= F.col("degree2")
    return pairs.select("user1", "user2",
                        F.when(pivot_first, F.col("user1")).otherwise(F.col("user2")).alias("pivot"),
                        F.when(pivot_first, F.col("user2")).otherwise(F.col("user1")).alias("other"))


def count_shared(oriented: DataFrame, links: DataFrame) -> DataFrame:
    """``(user1, user2, mutual_count)`` for oriented pairs sharing at least one listed id."""
    return (shared_neighbours(oriented, links)
            .groupBy("user1", "user2")
            .agg(F.count(F.lit(1)).alias("mutual_count")))


def shared_neighbours(oriented: DataFrame, adjacency: DataFrame, weights: str | None = None) -> DataFrame:
    """``(user1, user2, friend_id[, w_pivot, w_other])``: ids adjacent to both ends of a pair.

    Walks the pivot's neighbours and keeps those the other end also has, by
    an equi-join on ``(other, friend_id)`` whose key is unique on the
    adjacency side, so no row multiplies.  With ``weights`` the adjacency's
    weight column is carried from both ends.
    """
    pivot_side = adjacency.select(F.col("user_id").alias("pivot"), "friend_id",
                                  *([F.col(weights).alias("w_pivot")] if weights else []))
    other_side = adjacency.select(F.col("user_id").alias("other"), "friend_id",
                                  *([F.col(weights).alias("w_other")] if weights else []))
    walked = oriented.join(pivot_side, "pivot")
    if weights:
        return walked.join(other_side, ["other", "friend_id"]).select(
            "user1", "user2", "friend_id", "w_pivot", "w_other")
    return walked.join(other_side, ["other", "friend_id"], "left_semi").select("user1", "user2", "friend_id")


def mutual_counts(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``(user1, user2, mutual_count)`` = |F(user1) ∩ F(user2)|, pairs with none omitted."""
    return count_shared(orient_pairs(pairs, listed_degrees(links)), links)


def mutual_lists(oriented: DataFrame, links: DataFrame) -> DataFrame:
    """``(user1, user2, mutual_friends)``: for oriented pairs, the shared ids themselves, ascending."""
    return (shared_neighbours(oriented, links)
            .groupBy("user1", "user2")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("mutual_friends")))


def multiset_mutual_counts(multiplicities: DataFrame) -> DataFrame:
    """``(user1, user2, mutual_count)``: per friend pair, the sum over ids of the smaller number of repeats."""
    oriented = oriented_pairs(multiplicities.select("user_id", "friend_id"))
    return (shared_neighbours(oriented, multiplicities, weights="times")
            .groupBy("user1", "user2")
            .agg(F.sum(F.least("w_pivot", "w_other")).cast("bigint").alias("mutual_count")))


def with_zero_counts(pairs: DataFrame, counts: DataFrame, column: str = "mutual_count") -> DataFrame:
    """Every pair, with a count of 0 where ``counts`` has no row."""
    return (pairs.join(counts, ["user1", "user2"], "left")
            .select("user1", "user2", F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)))


def list_char_profiles(links: DataFrame) -> DataFrame:
    """Per member, the character counts of its printed list ``List(a, b)``.

    The text itself is never built (a hub's would be huge): its counts are
    sums over the listed ids of each digit and of the minus sign, plus the
    number of ids, which fixes the commas and spaces of the separators.
    """
    text = F.col("friend_id").cast("string")
    counts = [F.sum(char_count(text, d)).alias(f"c{d}") for d in DIGITS]
    return links.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ids"), F.sum(char_count(text, "-")).alias("minus"), *counts)


def pair_char_overlap(links: DataFrame) -> DataFrame:
    """``(user1, user2, char_overlap)`` for every friend pair, straight from the links.

    Each link carries its owner's character counts into the aggregation
    that finds the pairs, so one group sees both ends' counts and the score
    is computed there, without joining the counts to the pairs twice.  The
    links are dealt by pair first: no two links of a task would meet before
    that, and an aggregate would hold a group of many counts for each.

    For each character, the smaller of its counts in both lists is summed:
    the wrapper ``List()`` gives 6, each separator ``', '`` one comma and one
    space, and the rest comes from digits and minus signs.
    """
    digits = [f"c{d}" for d in DIGITS]
    tagged = links.join(own_shuffle(list_char_profiles(links)), "user_id").select(
        F.least("user_id", "friend_id").alias("user1"), F.greatest("user_id", "friend_id").alias("user2"), "ids", "minus", *digits)
    # Links are distinct, so a pair's group holds one link from each end.
    pairs = (tagged.repartition("user1", "user2").groupBy("user1", "user2")
             .agg(F.count(F.lit(1)).alias("directions"), *[F.min(c).alias(c) for c in ["ids", "minus", *digits]])
             .where(F.col("directions") == 2))
    score = F.lit(6) + 2 * (F.col("ids") - 1) + F.col("minus")
    for digit in digits:
        score = score + F.col(digit)
    return pairs.select("user1", "user2", score.cast("bigint").alias("char_overlap"))


def pair_overlap(links: DataFrame, metric: str = "ids") -> DataFrame:
    """Every friend pair scored by the overlap of its two friend lists.

    ``metric="ids"`` counts the shared ids (``mutual_count``; pairs sharing
    none are left out, as in ``mutual_counts``); ``metric="chars"`` counts
    the characters the two printed lists share (``char_overlap``; every
    friend pair is kept).
    """
    if metric == "ids":
        return count_shared(oriented_pairs(links), links)
    if metric == "chars":
        return pair_char_overlap(links)
    raise ValueError(f"unknown overlap metric: {metric!r}")
