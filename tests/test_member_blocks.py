"""Rounds over links that stay in place."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.functions.hashes import xxhash64
from amity.operators import friends as fr
from amity.operators import graph
from amity.operators.member_blocks import MemberBlocks


def test_hashes_agree_with_spark(spark):
    numbers = [0, 1, -1, 42, 2**63 - 1, -2**63, 123456789012]
    rows = spark.createDataFrame([(a, b) for a in numbers for b in numbers], "a long, b long")
    want = rows.select("a", "b", F.xxhash64("a").alias("one"), F.xxhash64("a", "b").alias("two")).toPandas()
    one = xxhash64(want["a"].to_numpy())
    assert np.array_equal(one, want["one"])
    assert np.array_equal(xxhash64(want["b"].to_numpy(), one), want["two"])


def test_a_round_moves_one_value_per_member_and_block(spark):
    """Member 0 has 3,000 friends, yet tells each block its value once, and no link is shuffled again."""
    edges = fr.friend_adjacency(spark.range(1, 3001).select(F.lit(0).cast("bigint").alias("user1"), F.col("id").alias("user2")))
    blocks = MemberBlocks(edges)
    told = blocks.begin().agg(F.sum(F.length("numbers"))).first()[0] // 8
    assert told <= 3000 + blocks.count
    blocks.drop()


@pytest.fixture()
def built(monkeypatch):
    """Counts the graphs cut into blocks: rounds read the blocks, not the edge list."""
    seen, real = [], MemberBlocks.__init__
    monkeypatch.setattr(MemberBlocks, "__init__", lambda self, adjacency: seen.append(1) or real(self, adjacency))
    return seen


@pytest.fixture()
def small_graph(spark):
    edges = fr.friend_adjacency(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "user1 long, user2 long"))
    return spark.range(1, 6).withColumnRenamed("id", "user_id"), edges


def test_labels_in_blocks(small_graph, built):
    nodes, edges = small_graph
    labels = dict(map(tuple, graph.label_propagation(nodes, edges).collect()))
    assert labels[5] == 5 and labels[1] == labels[2] == labels[3]
    assert {tuple(r) for r in graph.label_propagation(nodes, edges.limit(0)).collect()} == {(n, n) for n in range(1, 6)}
    assert len(built) == 2


def test_cores_in_blocks(small_graph, built):
    nodes, edges = small_graph
    assert dict(map(tuple, graph.core_numbers(nodes, edges).collect())) == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}
    assert {r.core for r in graph.core_numbers(nodes, edges.limit(0)).collect()} == {0}
    assert len(built) == 2


def test_ranks_in_blocks(small_graph, built):
    nodes, edges = small_graph
    ranks = dict(map(tuple, graph.pagerank(nodes, edges).collect()))
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-4) and max(ranks, key=ranks.get) == 3
    assert [r["rank"] for r in graph.pagerank(nodes, edges.limit(0)).collect()] == pytest.approx([0.2] * 5)
    assert len(built) == 2
