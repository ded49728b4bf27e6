"""Physical-plan properties: no Python in the hot path, no pair explosions, pruned scans."""

from __future__ import annotations

import pytest

from amity.operators import friends as fr
from amity.plans import friends, reviews
from amity.sources.tables import member_links, review_records


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", [
    friends.mutual_friend_lists, friends.mutual_friend_char_overlap, friends.multiset_mutual_counts,
    friends.member_degrees, friends.one_way_links, friends.friend_list_anomalies, friends.pair_profiles_left,
    
    reviews.area_ratings, reviews.area_user_ratings, reviews.business_review_volume,
    reviews.category_business_counts, reviews.top_businesses_per_category, reviews.review_quality_issues,
    reviews.businesses_also_reviewed,
    lambda spark, data: reviews.businesses_also_reviewed(spark, data, heavy_degree=3),
])
def test_no_python_or_cartesian_operators(spark, root, job):
    text = plan_text(job(spark, f"{root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, op


def test_member_filter_reaches_the_scan(spark, root):
    df = friends.mutual_friends_of_member(spark, f"{root}/sf0.001", member=1)
    text = df._jdf.queryExecution().sparkPlan().toString()
    pushed = [part.split("]")[0] for part in text.split("PushedFilters: ")[1:]]
    assert any("EqualTo(user_id,1)" in p for p in pushed), pushed


def test_scans_read_only_needed_columns(spark, root):
    df = reviews.distinct_reviewers(spark, f"{root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<user_id:string,business_id:string>" in text


def test_distinct_count_spreads_a_hot_business(spark, root):
    """The distinct count first aggregates on (business, user), so one business's rows spread."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reviews.distinct_reviewers(spark, f"{root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    keys = [part.split(")")[0] for part in text.split("hashpartitioning(")[1:]]
    assert any("business_id#" in k and "user_id#" in k for k in keys), keys


def test_top_k_is_take_ordered(spark, root):
    top = reviews.top_reviewers(spark, f"{root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(top)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_results_do_not_depend_on_partitioning(spark, root):
    data = f"{root}/odd"
    links = fr.listed_links(member_links(spark, data))
    base = sorted(fr.mutual_counts(fr.friend_pairs(links), links).collect())
    shuffled = fr.listed_links(member_links(spark, data).repartition(13))
    again = sorted(fr.mutual_counts(fr.friend_pairs(shuffled), shuffled).collect())
    assert base == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, root, folder):
    from pyspark.sql import functions as F

    data = f"{root}/{folder}"
    joined = reviews.approx_distinct_reviewers(spark, data).join(reviews.distinct_reviewers(spark, data), "business_id")
    worst = joined.agg(F.max(F.abs(F.col("reviewers_estimate") - F.col("reviewer_count")) / F.col("reviewer_count"))).first()[0]
    assert joined.count() == reviews.distinct_reviewers(spark, data).count()
    assert worst <= 0.1
    total = reviews.approx_reviewer_total(spark, data).first()[0]
    exact = review_records(spark, data).select("user_id").distinct().count()
    assert abs(total - exact) <= 0.02 * exact


def test_character_counts_are_not_grouped_before_their_pair_meets(spark):
    """Groups of a dozen counts per link would fill a task's memory without merging anything."""
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 3)], "user_id long, friend_id long")
    scored = fr.pair_char_overlap(links)
    assert [tuple(r) for r in scored.collect()] == [(1, 2, 6)]
    dealt = scored._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1]
    assert "RepartitionByExpression [user1" in dealt
