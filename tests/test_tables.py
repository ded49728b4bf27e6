"""Tables survive a new session's empty catalog, other settings and a changed source."""

from __future__ import annotations

from amity import config
from amity.plans import friends, landing, reviews
from amity.sinks.tables import append_new_keys, replace_table
from tests.helpers import rows_of, write_tables


def forget(spark, name):
    """What a new session with an in-memory catalog sees: files, but no table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_replace_after_the_catalog_lost_the_table(spark):
    old = spark.range(5).withColumnRenamed("id", "user_id")
    replace_table(old, "amity_test_replaced", bucket_by="user_id")
    forget(spark, "amity_test_replaced")
    assert replace_table(old.limit(3), "amity_test_replaced", bucket_by="user_id", buckets=7).count() == 3
    # The new rows may come from the table itself.
    assert replace_table(spark.table("amity_test_replaced").limit(2), "amity_test_replaced").count() == 2


def test_a_stop_between_any_two_steps_leaves_a_readable_table(spark, monkeypatch):
    name = "amity_test_switched"
    replace_table(spark.range(3), name)
    held = spark.table(name)
    run = type(spark).sql
    for stop_at in range(1, 9):
        calls = []

        def stopping(session, statement, *args, **kwargs):
            calls.append(statement)
            if len(calls) == stop_at:
                raise InterruptedError(statement)
            return run(session, statement, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", stopping)
        try:
            replace_table(spark.range(5), name)
            done = True
        except InterruptedError:
            done = False
        monkeypatch.setattr(type(spark), "sql", run)
        assert spark.table(name).count() in (3, 5)
        if done:
            break
    assert done and spark.table(name).count() == 5 and held.count() in (3, 5)


def test_append_finds_the_files_of_an_earlier_session(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    assert append_new_keys(first, "amity_test_appended", "k").count() == 2
    forget(spark, "amity_test_appended")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        more = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
        assert sorted(rows_of(append_new_keys(more, "amity_test_appended", "k"))) == [(1, "a"), (2, "b"), (3, "c")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_merged_lists_follow_a_source_that_shrank(spark, tmp_path):
    folder = write_tables(str(tmp_path), member_links=[(1, [2, 3]), (2, [1])])
    friends.merge_friend_lists(spark, folder).count()
    write_tables(folder, member_links=[(1, [2])])
    spark.catalog.clearCache()
    assert rows_of(friends.merge_friend_lists(spark, folder)) == [(1, (2,))]


def test_tabs_before_a_final_carriage_return_are_kept(spark, tmp_path):
    """Only tabs at the very end are removed, so the first line has two fields and the second three."""
    lines = [(1, "adjacency", "7\t\r"), (2, "adjacency", "1\t2,3\t\r")]
    folder = write_tables(str(tmp_path), landing_lines=lines)
    assert rows_of(landing.load_adjacency(spark, folder)) == [(7, ())]
    assert [r[0] for r in rows_of(landing.quarantine_bad_lines(spark, folder).select("line_id"))] == [2]


def test_report_keeps_an_address_with_a_line_feed_whole(spark, tmp_path):
    folder = write_tables(str(tmp_path), review_records=[("r1", "u1", "b1", 5.0)],
                          business_listings=[("b1", "1 Main St\nPalo Alto, CA", "List()")])
    assert rows_of(reviews.top_business_report(spark, folder)) == [("(b1,1 Main St\nPalo Alto, CA ,List(),1)",)]


def test_stream_state_folder_depends_on_settings_only(spark):
    assert "amity_state" in config.state_dir(spark, "x") or config.state_dir(spark, "x").startswith(config.output_dir(spark, ""))
    assert config.state_dir(spark, "x") == config.state_dir(spark.newSession(), "x")
