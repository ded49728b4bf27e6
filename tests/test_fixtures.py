"""Hand-sized inputs whose results were worked out by hand, dirty rows included."""

from __future__ import annotations

import pytest

from amity.plans import friends, reviews
from tests.helpers import rows_of, write_tables

# Friend lists: 5 -> 1 is one-way, (1,4) share nothing, 10 catches string ordering.
# Member 3's list is split over two rows and repeats an id; 4 also has a null and an empty list.
LINKS = [
    (1, [2, 3, 4, 10]),
    (2, [1, 3, 10]),
    (3, [1]),
    (3, [2, 2, None]),
    (4, [1]),
    (4, None),
    (4, []),
    (5, [1, 2]),
    (10, [1, 2]),
]

# Member 10 has no profile; member 2 has two rows; member 1 has stray spaces.
PROFILES = [
    (1, " Ada", "Ash ", "1 Oak St", "Springfield", "IL", "99999"),
    (2, "Bo", "Birch", "2 Elm St", None, None, None),
    (2, "Bo", "Beech", "9 Elm St", None, None, None),
    (3, "Cy", "Cedar", "3 Fir St", None, None, None),
    (4, "Di", None, "4 Yew St", None, None, None),
]


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("graph")), member_links=LINKS, member_profiles=PROFILES)


def test_mutual_friend_counts(spark, graph_dir):
    got = sorted(rows_of(friends.mutual_friend_counts(spark, graph_dir)))
    assert got == [(1, 2, 2), (1, 3, 1), (1, 10, 1), (2, 3, 1), (2, 10, 1)]


def test_reciprocal_pairs_keep_pairs_without_mutual_friends(spark, graph_dir):
    got = sorted(rows_of(friends.reciprocal_pairs(spark, graph_dir)))
    assert got == [(1, 2), (1, 3), (1, 4), (1, 10), (2, 3), (2, 10)]


def test_char_overlap(spark, graph_dir):
    got = dict(((a, b), c) for a, b, c in rows_of(friends.mutual_friend_char_overlap(spark, graph_dir)))
    # 'List(2, 3, 4, 10)' and 'List(1, 3, 10)': wrapper 6, two commas, two spaces, '1', '0', '3'.
    assert got[(1, 2)] == 13
    # 'List(2, 3, 4, 10)' and 'List(1)': only the wrapper and the digit 1.
    assert got[(1, 4)] == 7
    assert len(got) == 6


def test_top_mutual_pairs_with_profiles(spark, graph_dir):
    got = rows_of(friends.top_mutual_pairs(spark, graph_dir, k=3))
    assert [r[:3] for r in got] == [(1, 2, 2), (1, 3, 1), (1, 10, 1)]
    # Member 2's greatest row wins: ('Bo', 'Birch') > ('Bo', 'Beech').
    assert got[0][3:] == (" Ada", "Ash ", "1 Oak St", "Bo", "Birch", "2 Elm St")
    assert got[2][6:] == (None, None, None)


def test_pair_profiles_multiplies_and_drops(spark, graph_dir):
    got = rows_of(friends.pair_profiles(spark, graph_dir))
    pairs = sorted((r[0], r[1]) for r in got)
    # (1,2) twice for member 2's two profiles; pairs with member 10 dropped.
    assert pairs == [(1, 2), (1, 2), (1, 3), (2, 3), (2, 3)]
    assert spark.table("global_temp.amity_pair_profiles").count() == 5


def test_top_pairs_report_template(spark, graph_dir):
    got = rows_of(friends.top_pairs_report(spark, graph_dir, k=3))
    assert got[0] == (1, "count: 2 (1,2)    user1: 1  details : Ada Ash , 1 Oak St  user2: 2   details : Bo Birch, 2 Elm St")
    assert got[2][1].endswith("details : null null, null")


def test_mutual_friend_report_lines(spark, graph_dir):
    got = sorted(r[0] for r in rows_of(friends.mutual_friend_report(spark, graph_dir)))
    assert got == ["(1,10)\t1", "(1,2)\t2", "(1,3)\t1", "(2,10)\t1", "(2,3)\t1"]


def test_multiset_counts_keep_repeats(spark, graph_dir):
    got = dict(((a, b), c) for a, b, c in rows_of(friends.multiset_mutual_counts(spark, graph_dir)))
    # Member 3 lists 2 twice, but member 1 lists it once: the minimum stays 1.
    assert got[(1, 3)] == 1


def test_friend_list_anomalies(spark, graph_dir):
    got = {r[0]: r[1:] for r in rows_of(friends.friend_list_anomalies(spark, graph_dir))}
    assert got[3] == (2, 0, 1, False, 0)
    assert got[4] == (3, 1, 0, False, 0)
    assert got[1] == (1, 0, 0, False, 0)


def test_member_degrees_law(spark, graph_dir):
    for user, listed, friend, one_way in rows_of(friends.member_degrees(spark, graph_dir)):
        assert friend + one_way <= listed
    got = {r[0]: r[1:] for r in rows_of(friends.member_degrees(spark, graph_dir))}
    assert got[5] == (2, 0, 2)
    assert got[1] == (4, 4, 0)


def test_one_way_links(spark, graph_dir):
    assert sorted(rows_of(friends.one_way_links(spark, graph_dir))) == [(5, 1, True), (5, 2, True)]


def test_mutual_friends_of_member(spark, graph_dir):
    got = sorted(rows_of(friends.mutual_friends_of_member(spark, graph_dir, member=1)))
    assert got == [(2, 2), (3, 1), (4, 0), (10, 1)]


# Listings: b1 twice verbatim; b2 matches through 'East Palo Alto' with two commas and
# spaces; b3 matches but has no review; b4 (no comma) and b5 (lower case) do not match;
# b6 matches through a tab.  Reviews: u1 rates b1 three times; b9 has no listing.
LISTINGS = [
    ("b1", "1 Oak StPalo Alto, CA 94301", "List(American (New), Restaurants)"),
    ("b1", "1 Oak StPalo Alto, CA 94301", "List(American (New), Restaurants)"),
    ("b2", "2 Elm StEast Palo Alto,,  CA 94303", "List(Food)"),
    ("b3", "3 Fir StPalo Alto, CA 94304", "List()"),
    ("b4", "4 Yew StPalo Alto CA 94301", "List(Bars)"),
    ("b5", "5 Ash Stpalo alto, ca 94301", "List(Food)"),
    ("b6", "6 Elm StPalo Alto,\tCA 94301", None),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0), ("r1", "u1", "b1", 5.0), ("r2", "u1", "b1", 5.0), ("r3", "u1", "b1", 3.0),
    ("r4", "u2", "b1", 4.0), ("r5", "u1", "b2", 5.0), ("r6", "u3", "b4", 2.0), ("r7", "u1", "b9", 1.0),
    ("r8", "u2", "b9", 1.0), ("r9", "u3", "b9", 1.0), ("r10", "", "b6", None), ("r11", "u4", "b6", 0.0),
]


@pytest.fixture(scope="module")
def review_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("reviews")), business_listings=LISTINGS, review_records=REVIEWS)


def test_top_businesses_cut_before_join(spark, review_dir):
    got = rows_of(reviews.top_businesses(spark, review_dir, k=3))
    # b9 (3 reviewers) takes a slot and has no listing; b1 and b6 have 2 (the empty user counts).
    assert [(r[0], r[3]) for r in got] == [("b1", 2), ("b6", 2)]
    got = rows_of(reviews.top_businesses(spark, review_dir, k=4))
    # b2 beats b4 on id for the last slot.
    assert [(r[0], r[3]) for r in got] == [("b1", 2), ("b2", 1), ("b6", 2)]


def test_business_rating_counts(spark, review_dir):
    got = {r[0]: r[1] for r in rows_of(reviews.business_rating_counts(spark, review_dir))}
    assert got == {"b1": 3, "b2": 1, "b4": 1, "b6": 2, "b9": 3}


def test_area_ratings(spark, review_dir):
    got = rows_of(reviews.area_ratings(spark, review_dir))
    assert got == [("b1", "u1", 3.0), ("b1", "u1", 5.0), ("b1", "u2", 4.0), ("b2", "u1", 5.0),
                   ("b6", "", None), ("b6", "u4", 0.0)]


def test_area_user_ratings_null_row_for_unreviewed(spark, review_dir):
    got = sorted(rows_of(reviews.area_user_ratings(spark, review_dir)), key=repr)
    assert (None, None) in got and ("u1", 5.0) in got and len(got) == 6


def test_area_rating_report(spark, review_dir):
    assert rows_of(reviews.area_rating_report(spark, review_dir)) == [
        ("u1,3.0",), ("u1,5.0",), ("u2,4.0",), ("u1,5.0",), (",null",), ("u4,0.0",)]


def test_review_quality_issues(spark, review_dir):
    got = dict(rows_of(reviews.review_quality_issues(spark, review_dir)))
    assert got == {"r10": "null_rating", "r11": "bad_rating", "r7": "unknown_business",
                   "r8": "unknown_business", "r9": "unknown_business"}


def test_category_counts(spark, review_dir):
    got = {r[0]: r[1:] for r in rows_of(reviews.category_business_counts(spark, review_dir))}
    assert got["Food"] == (2, 1)
    assert got["American (New)"] == (1, 2)
    assert got["Bars"] == (1, 1)
    assert "" not in got


def test_review_upsert_is_idempotent(spark, review_dir):
    first = sorted(rows_of(reviews.review_upsert(spark, review_dir)))
    again = sorted(rows_of(reviews.review_upsert(spark, review_dir)))
    assert first == again
    assert len(first) == 11


def test_pair_overlap_metrics(spark, graph_dir):
    from amity.operators import friends as fr
    from amity.sources.tables import member_links

    links = fr.listed_links(member_links(spark, graph_dir))
    assert sorted(rows_of(fr.pair_overlap(links, "ids"))) == sorted(rows_of(friends.mutual_friend_counts(spark, graph_dir)))
    assert sorted(rows_of(fr.pair_overlap(links, "chars"))) == sorted(
        rows_of(friends.mutual_friend_char_overlap(spark, graph_dir)))
    with pytest.raises(ValueError):
        fr.pair_overlap(links, "words")


def test_merge_friend_lists_upsert_is_stable(spark, graph_dir):
    first = sorted(rows_of(friends.merge_friend_lists(spark, graph_dir)))
    again = sorted(rows_of(friends.merge_friend_lists(spark, graph_dir)))
    assert first == again
    assert [u for u, _ in first] == [1, 2, 3, 4, 5, 10]
    assert dict(first)[4] == (1,)
