"""Documents with columns named like those that the operators add."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from amity.llm import mixing, quality, sharding

DOCS = "doc_id long, text string, source string, score double, shard int, text_hash string, virtual_slot int, shuffle_key int"


def _docs(spark):
    texts = [None, "", "one two", "a b c d e f g"]
    return spark.createDataFrame([(i, texts[i % 4], "ab"[i % 2], 0.5, -1, "own", -1, -1) for i in range(200)], DOCS)


def test_scores_go_to_the_column_asked_for(spark):
    found = quality.scored(_docs(spark), quality.FactorisationMachine(), "fresh")
    assert found.columns == [*_docs(spark).columns, "fresh"]
    assert {r.score for r in found.collect()} == {0.5}


def test_shards_replace_columns_of_their_names(spark, scratch_dir):
    found = sharding.sharded(_docs(spark), 4, f"{scratch_dir}/map")
    assert sorted(found.columns) == sorted(_docs(spark).columns)
    rows = found.collect()
    assert len(rows) == 200 and {r.text_hash for r in rows} == {"own"} and min(r.shard for r in rows) >= 0


def test_whole_documents_are_never_cut(spark):
    docs = _docs(spark)
    plan = mixing.mix_plan(docs, mixing.cyclic_weights(docs), shards=3, block_words=5)
    mixed = mixing.mixed_documents(docs, plan, whole=True)
    assert sorted(mixed.columns) == sorted(docs.columns)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = mixed.collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    taken = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(mixing.word_count()).alias("words")).collect()}
    for source, target in plan.select("source", "target").distinct().collect():
        assert abs(taken[source] - target) <= 7
