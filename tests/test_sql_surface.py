"""The SQL forms of the jobs return the same rows as the DataFrame jobs."""

from __future__ import annotations

import re

import pytest

from amity.plans import friends, reviews
from amity.sql import functions, reports
from amity.sql import statements as st
from tests.helpers import rows_of, same_rows, write_tables


@pytest.mark.parametrize("statement,job", [
    (st.MUTUAL_FRIEND_COUNTS, friends.mutual_friend_counts),
    (st.CHAR_OVERLAP_SCORES, friends.mutual_friend_char_overlap),
    (st.PAIR_PROFILES, friends.pair_profiles),
    (st.BUSINESS_RATING_COUNTS, reviews.business_rating_counts),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statement_equals_job(spark, root, folder, statement, job):
    data = f"{root}/{folder}"
    assert same_rows(rows_of(st.run(spark, data, statement)), rows_of(job(spark, data)))


def test_area_statement_keeps_the_pattern(spark, root):
    data = f"{root}/odd"
    assert same_rows(rows_of(st.area_user_ratings(spark, data)), rows_of(reviews.area_user_ratings(spark, data)))


def test_sort_by_orders_each_partition(spark, root):
    df = st.run(spark, f"{root}/sf0.001", st.RATING_COUNTS_SORTED_WITHIN_PARTITIONS)
    for part in df.rdd.glom().collect():
        counts = [row["rating_count"] for row in part]
        assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("call,expected", [
    ("char_overlap('aab', 'abb')", 2),
    ("char_overlap('List(1, 2)', 'List(2, 11)')", 10),
    ("char_overlap('', 'abc')", 0),
    ("char_overlap(NULL, 'abc')", None),
    ("char_count('banana', 'a')", 3),
    ("mutual_count(array(1L, 2L, 2L), array(2L, 3L, 2L))", 1),
    ("mutual_count(array(1L), array(2L))", 0),
    ("list_text(array(10L, 9L))", "List(9, 10)"),
])
def test_sql_functions(spark, call, expected):
    functions.register_functions(spark)
    assert spark.sql(f"SELECT {call}").first()[0] == expected


def test_unique_reviews_need_no_sort(spark, root):
    plan = reviews.business_rating_average(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_shared_friends_are_probed_without_sorting_the_walked_links(spark, root):
    counts = st.run(spark, f"{root}/sf0.001", st.MUTUAL_FRIEND_COUNTS)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [other" in plan and "LeftSemi" in plan


def test_walked_links_carry_their_pair_only(spark, root):
    counts = st.run(spark, f"{root}/sf0.001", st.MUTUAL_FRIEND_COUNTS)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    walked = re.search(r"Exchange hashpartitioning\(other#.*\n.*Project \[(.*)\]", plan).group(1)
    assert [re.sub(r"#.*", "", column) for column in walked.split(", ")] == ["pivot", "other", "friend_id"]


def test_area_report_needs_no_outer_join(spark, tmp_path):
    """Repeated and re-delivered listings, an area business without reviews, and null or empty values in reviews."""
    here, there = "1 Main StPalo Alto, CA", "2 Main StBerkeley, CA"
    folder = write_tables(
        str(tmp_path),
        business_listings=[("b1", here, "List()"), ("b1", here, "List()"), ("b1", there, "List()"), ("b2", there, None), ("b3", here, None), ("b4", None, None)],
        review_records=[("r1", "u1", "b1", 5.0), ("r1", "u1", "b1", 5.0), ("r2", "u1", "b2", 4.0), ("r3", "", "b1", None), ("r4", None, "b1", 1.0), ("r5", "u5", None, 1.0)])
    st.register_views(spark, folder)
    reports.register_table_functions(spark)
    report = spark.sql(reports.REPORTS["area_user_ratings"])
    assert same_rows(rows_of(report), [("u1", 5.0), ("", None), (None, 1.0), (None, None)])
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan and "Outer" not in plan
