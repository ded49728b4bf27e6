"""Raw feed parsing: odd lines one by one, and write-then-load round trips."""

from __future__ import annotations

import pytest

from amity.plans import landing
from amity.sources import text
from tests.helpers import rows_of, write_tables

# Made-up raw lines, each with a defect of the kind the feeds deliver.
LINES = [
    (1, "adjacency", "1\t2,3,4"),
    (2, "adjacency", "1\t5,x17,,  6 \r"),          # unreadable and empty tokens, spaces, CR
    (3, "adjacency", "2\t\t\t"),                     # list-less after trailing tabs: one field
    (4, "adjacency", "x17\t1,2"),                    # unreadable owner
    (5, "adjacency", "3\t1\t2"),                     # three fields
    (6, "adjacency", " 7 \t"),                       # owner only, trailing tab
    (7, "adjacency", "8\t,"),                        # two fields, no readable friend
    (8, "adjacency", "99999999999999999999\t1"),     # owner beyond 64 bits
    (10, "profiles", "1,Ada,Ash,1 Oak St,Springfield,IL,99999"),
    (11, "profiles", "2,Bo,,"),                      # trailing empties dropped
    (12, "profiles", "3,,Cedar"),                    # empty field kept as empty string
    (13, "profiles", "u392,Di,Dogwood,4 Yew St"),
    (14, "profiles", ""),
    (20, "reviews", "r1::u1::b1::5.0"),
    (21, "reviews", "r2::::b2::five"),               # empty reviewer, unreadable rating
    (22, "reviews", "r3::u3::b3"),                   # no rating
    (23, "reviews", "r4::u4::::"),                   # too few fields once trailing ones drop
    (24, "reviews", "r5::u5::b5:: 4 ::extra"),
    (25, "reviews", "r6::u6::b6:::"),                # a lone ':' is a field
    (30, "listings", "b1::1 Oak StPalo Alto, CA 94301::List(Food, Bars)"),
    (31, "listings", "::2 Elm St::List()"),
    (32, "listings", "b3"),
    (40, "pictures", "anything"),
]


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("landing")), landing_lines=LINES)


def test_quarantine_reasons(spark, landing_dir):
    got = {r[0]: r[3] for r in rows_of(landing.quarantine_bad_lines(spark, landing_dir))}
    assert got == {3: "field_count", 4: "bad_id", 5: "field_count", 6: "field_count", 8: "bad_id",
                   13: "bad_id", 14: "bad_id", 23: "field_count", 31: "field_count", 40: "unknown_feed"}


def test_load_adjacency(spark, landing_dir):
    got = sorted(rows_of(landing.load_adjacency(spark, landing_dir)))
    assert got == [(1, (2, 3, 4, 5, 6)), (8, ())]


def test_load_profiles(spark, landing_dir):
    got = sorted(rows_of(landing.load_profiles(spark, landing_dir)))
    assert got == [(1, "Ada", "Ash", "1 Oak St"), (2, "Bo", None, None), (3, "", "Cedar", None)]


def test_load_reviews(spark, landing_dir):
    got = sorted(rows_of(landing.load_reviews(spark, landing_dir)))
    assert got == [("r1", "u1", "b1", 5.0), ("r2", "", "b2", None), ("r3", "u3", "b3", None),
                   ("r5", "u5", "b5", 4.0), ("r6", "u6", "b6", None)]


def test_load_listings(spark, landing_dir):
    got = sorted(rows_of(landing.load_listings(spark, landing_dir)), key=repr)
    assert got == [("b1", "1 Oak StPalo Alto, CA 94301", "List(Food, Bars)"), ("b3", None, None)]


def test_feed_summary_adds_up(spark, landing_dir):
    for feed, lines, loaded, quarantined, distinct in rows_of(landing.landing_feed_summary(spark, landing_dir)):
        assert loaded + quarantined == lines
        assert distinct <= lines


def test_round_trip_of_typed_tables(spark, root, tmp_path):
    """Print the typed tables in the feed formats, load them back, and get the same rows."""
    from pyspark.sql import functions as F

    from amity.sources.tables import business_listings, review_records

    data = f"{root}/sf0.001"
    reviews = review_records(spark, data).where(F.col("rating").isNotNull() & (F.col("user_id") != ""))
    listings = business_listings(spark, data).where(F.col("address").isNotNull() & F.col("categories").isNotNull())
    lines = (reviews.select(F.lit("reviews").alias("feed"),
                            F.concat_ws("::", "review_id", "user_id", "business_id",
                                        F.col("rating").cast("string")).alias("line"))
             .unionByName(listings.select(F.lit("listings").alias("feed"),
                                          F.concat_ws("::", "business_id", "address", "categories").alias("line")))
             .withColumn("line_id", F.monotonically_increasing_id())
             .select("line_id", "feed", "line"))
    folder = str(tmp_path)
    lines.coalesce(1).write.parquet(f"{folder}/landing_lines.parquet")
    assert sorted(rows_of(landing.load_reviews(spark, folder))) == sorted(rows_of(reviews))
    assert sorted(rows_of(landing.load_listings(spark, folder)), key=repr) == sorted(rows_of(listings), key=repr)


def test_text_file_loaders(spark, tmp_path):
    from amity.sources import text

    path = tmp_path / "adjacency.txt"
    path.write_text("1\t2,3,\n2\t1,3\n4\t\n3\t1\t2\nx\t1\n")
    sets, rejected = text.load_adjacency_text(spark, str(path))
    assert sorted(rows_of(sets)) == [(1, (2, 3)), (2, (1, 3))]
    assert sorted(r[3] for r in rows_of(rejected)) == ["bad_id", "field_count", "field_count"]
    path = tmp_path / "business.txt"
    path.write_text("b1::1 Oak StPalo Alto, CA 94301::List(Food, Bars)\n::x::y\n")
    listings, rejected = text.load_listings_text(spark, str(path))
    assert rows_of(listings) == [("b1", "1 Oak StPalo Alto, CA 94301", "List(Food, Bars)")]
    assert [r[3] for r in rows_of(rejected)] == ["field_count"]


@pytest.mark.parametrize("load,feed", [
    (text.load_profiles_text, "profiles"), (text.load_reviews_text, "reviews"), (text.load_listings_text, "listings")])
def test_text_files_load_like_delivered_lines(spark, scratch_dir, load, feed):
    lines = [line for _, name, line in LINES if name == feed and "\n" not in line and "\r" not in line]
    with open(f"{scratch_dir}/{feed}.txt", "w", encoding="utf-8", newline="") as file:
        file.writelines(f"{line}\n" for line in lines)
    rows, rejected = load(spark, f"{scratch_dir}/{feed}.txt")
    assert rows.count() > 0 and rejected.count() > 0
    assert rows.count() + rejected.count() == len(lines)
