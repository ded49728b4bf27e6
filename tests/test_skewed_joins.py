"""Joins on a hot key are split over tasks when neither side can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amity.operators import friends as fr
from amity.operators import graph
from amity.operators.joins import own_shuffle
from amity.plans import reviews

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture()
def split_early(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_EARLY}
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture()
def hub_links(split_early, scratch_dir):
    """Made-up links in 12 files: member 0 lists 40,000 others, who list it back."""
    others = split_early.range(1, 40_001, numPartitions=12)
    links = others.select(F.lit(0).cast("bigint").alias("user_id"), F.col("id").alias("friend_id")).union(
        others.select(F.col("id"), F.lit(0).cast("bigint")))
    links.write.parquet(f"{scratch_dir}/links")
    return split_early.read.parquet(f"{scratch_dir}/links")


def is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fr.oriented_pairs, fr.pair_char_overlap])
def test_links_of_a_hub_meet_its_totals_in_many_tasks(hub_links, job):
    assert is_split(job(hub_links))


def test_edges_around_one_centre_are_split(hub_links):
    edges = hub_links.where("user_id > friend_id").select(F.col("user_id").alias("hi"), F.col("friend_id").alias("lo"))
    assert is_split(graph._large_star(edges))


def test_links_of_a_hub_meet_cached_state_in_many_tasks(hub_links):
    state = hub_links.groupBy("user_id").agg(F.count("*").alias("n")).persist()
    state.count()
    joined = hub_links.join(own_shuffle(state), "user_id").groupBy("friend_id").agg(F.sum("n").alias("n"))
    assert is_split(joined)
    state.unpersist()


@pytest.mark.parametrize("job", [reviews.area_ratings, reviews.area_user_ratings, reviews.area_top_businesses, reviews.area_rating_spread])
def test_reviews_of_a_hot_business_meet_the_area_in_many_tasks(split_early, scratch_dir, job):
    """Made-up reviews in 12 files: 40,000 of one business in the area and a few of others."""
    rows = split_early.range(0, 41_000, numPartitions=12)
    rows.selectExpr("concat('r', id) AS review_id", "concat('u', id) AS user_id",
                    "if(id < 40000, 'hot', concat('b', id)) AS business_id", "5D AS rating").write.parquet(f"{scratch_dir}/review_records.parquet")
    split_early.range(40_000, 41_000).selectExpr("concat('b', id) AS business_id", "'1 Main StPalo Alto, CA' AS address", "'List()' AS categories").union(
        split_early.sql("SELECT 'hot', '2 Main StPalo Alto, CA', 'List()'")).write.parquet(f"{scratch_dir}/business_listings.parquet")
    assert is_split(job(split_early, scratch_dir))
