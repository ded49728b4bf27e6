"""Places named in addresses: lengths, separators and names that end or begin like one."""

from __future__ import annotations

import re

from amity.operators import places as pl
from amity.plans import areas
from tests.helpers import write_tables

PLACES = [("Palo Alto", "CA"), ("East Palo Alto", "CA"), ("Alto", "CA"), ("Palo Alto", "TX"), ("Ö", "CA"), ("Paris, Texas", "TX"),
          ("Odd,", "CA"), ("Odd", "CA"), (",", "CA"), ("San José", " CA"), ("X", "C"), (None, "CA"), ("", "CA"), ("Rome", ""), ("Rome", None)]
ADDRESSES = [
    "529 Alma StPalo Alto, CA 94301", "1 BayEast Palo Alto, CA", "Palo Alto,,, \t\n CA", "Palo Alto CA", "palo alto, CA", "Palo Alto , CA",
    "Palo Alto, TX and Palo Alto, CA", "East Palo Alto, TX", "Ö, CA", "5 RueParis, Texas, TX", "Odd,, CA", "Odd, CA", ",, CA", "San José,  CA",
    "San José, CA", "X, CA", None, "", ", ", "Alto, CA", "a, " * 300 + "Alto, CA", "x" * 5000 + "Palo Alto, CA", "\U0001F600Alto, CA"]


def _plain(address, places):
    named = {(c, s) for c, s in places if c and s and re.search(re.escape(c) + r",+[ \t\n\v\f\r]+" + re.escape(s), address or "")}
    longest = max((len(c) for c, _ in named), default=0)
    return {(c, s) for c, s in named if len(c) == longest}


def test_named_places_equal_a_search_for_each(spark):
    places = pl.distinct_places(spark.createDataFrame(PLACES + PLACES[:3], "city string, state string"))
    listings = spark.createDataFrame([(f"b{i}", a) for i, a in enumerate(ADDRESSES)] * 2, "business_id string, address string")
    named = pl.named_places(listings, places)
    found = [tuple(r) for r in named.collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(f"b{i}", *place) for i, a in enumerate(ADDRESSES) for place in _plain(a, PLACES)}
    plan = named._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_comparison_without_places_or_reviews(spark, tmp_path):
    folder = write_tables(str(tmp_path), business_listings=[("b", "Palo Alto, CA", "List()")])
    assert areas.area_comparison(spark, folder).count() == 0
    folder = write_tables(str(tmp_path), business_listings=[("b", "Palo Alto, CA", "List()")], places=[(1, "Palo Alto", "CA")])
    assert [tuple(r) for r in areas.area_comparison(spark, folder).collect()] == [("Palo Alto", "CA", 1, 0, None)]


def test_later_reviews_are_added_to_the_stored_sets(spark):
    first = spark.createDataFrame([("b1", "u1"), ("b1", "u1"), ("b2", "u1"), ("b2", "")], "business_id string, user_id string")
    later = spark.createDataFrame([("b1", "u2"), ("b2", "u1")], "business_id string, user_id string")
    groups = spark.createDataFrame([(b, "Rome", "NY", None) for b in ("b1", "b2", "b3")], "business_id string, city string, state string, category string")
    areas.stored_reviewer_sets(first, "amity_test_reviewer_sets")
    assert [tuple(r) for r in areas.reviewers_by_group(groups, spark.table("amity_test_reviewer_sets")).collect()] == [("Rome", "NY", None, 3, 2)]
    sets = areas.stored_reviewer_sets(later, "amity_test_reviewer_sets")
    assert sets.count() == 4
    assert [tuple(r) for r in areas.reviewers_by_group(groups, sets).collect()] == [("Rome", "NY", None, 3, 3)]


def test_reviewers_meet_their_groups_in_as_many_tasks_as_needed(spark, monkeypatch):
    """Rows with a null or empty reviewer, a null business, repeats and a group without reviews."""
    sets = spark.createDataFrame([("b1", "u1"), ("b2", "u1"), ("b2", ""), ("b2", None), (None, "u3"), ("b4", "u4")] + [("b1", f"v{i}") for i in range(20)],
                                 "business_id string, user_id string")
    groups = spark.createDataFrame([("b1", "Rome", "NY", None), ("b2", "Rome", "NY", None), ("b2", "Rome", "NY", None), ("b1", None, None, "Bars"),
                                    ("b3", "Rome", "NY", "Bars"), ("b1", None, None, None), ("b2", None, None, None), ("b3", None, None, None)],
                                   "business_id string, city string, state string, category string")
    monkeypatch.setattr(areas, "_TASK_PAIRS", 7)
    counted = areas.reviewers_by_group(groups, sets)
    assert sorted(map(tuple, counted.collect()), key=repr) == sorted(
        [("Rome", "NY", None, 2, 22), (None, None, "Bars", 1, 21), ("Rome", "NY", "Bars", 1, 0), (None, None, None, 3, 22)], key=repr)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    # 21 reviewers of b1 in three groups and 3 rows of b2 in two: 69 pairs.
    assert re.search(r"Generate explode\(groups.*\n.*hashpartitioning\(user_id#\d+, 10\)", plan) and "Expand" not in plan
