"""A whole delivery: from the landing table and from text files, with lines sent twice or unreadable."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from amity.plans import deliveries, friends
from amity.sources.tables import landing_lines
from amity.sources.text import delivery_lines


def _counted(rows):
    return Counter(tuple(r) for r in rows.collect())


def test_text_files_give_the_same_reports(spark, root, scratch_dir):
    data_dir = f"{root}/sf0.001"
    lines = landing_lines(spark, data_dir)
    want = _counted(deliveries.feed_reports(spark, data_dir))
    assert len({report for report, _ in want}) == 4
    paths = {feed: f"{scratch_dir}/{feed}" for feed in deliveries.TABLE_OF_FEED}
    for feed, path in paths.items():
        lines.where(F.col("feed") == feed).select("line").write.text(path, lineSep="\n")
    assert _counted(deliveries.delivery_reports(delivery_lines(spark, **paths), f"{scratch_dir}/loaded")) == want
    # The same lines again, under new ids and in another order, change nothing.
    again = lines.union(lines.withColumn("line_id", F.col("line_id") + 10**9)).orderBy(F.desc("line"))
    assert _counted(deliveries.delivery_reports(again, f"{scratch_dir}/again")) == want


def test_loaded_folder_serves_other_jobs_and_keeps_dropped_lines(spark, scratch_dir):
    lines = spark.createDataFrame([
        (1, "adjacency", "1\t2,3"), (2, "adjacency", "2\t1,3"), (3, "adjacency", "3\t1,2"), (4, "adjacency", "x17\t1"),
        (5, "profiles", "1,Ada,Byron,Main St"), (6, "reviews", "r1::u1"), (7, "fax", "what"), (8, None, "lost"),
    ], "line_id long, feed string, line string")
    folder = f"{scratch_dir}/small"
    deliveries.load_delivery(lines, folder)
    assert {tuple(r) for r in friends.mutual_friend_counts(spark, folder).collect()} == {(1, 2, 1), (1, 3, 1), (2, 3, 1)}
    dropped = spark.read.parquet(f"{folder}/quarantine.parquet").select("line_id", "feed", "line", "reason")
    assert {tuple(r) for r in dropped.collect()} == {
        (4, "adjacency", "x17\t1", "bad_id"), (6, "reviews", "r1::u1", "field_count"), (7, "fax", "what", "unknown_feed"), (8, None, "lost", "unknown_feed")}


def test_empty_delivery_has_no_reports(spark, scratch_dir):
    none = spark.createDataFrame([], "line_id long, feed string, line string")
    assert deliveries.delivery_reports(none, f"{scratch_dir}/none").count() == 0
