"""Graph jobs against plain-Python versions on random graphs with hubs and dirty lists."""

from __future__ import annotations

import random

import pytest

from amity.plans import friends
from tests.helpers import rows_of, write_tables


def random_links(seed: int, members: int = 60, hubs: int = 2):
    """Made-up friend lists: a few hubs linked to most members, one-way links,
    self-links, repeats, null lists, split lists and ids without rows."""
    rng = random.Random(seed)
    edges = set()
    for h in range(hubs):
        for v in range(members):
            if v != h and rng.random() < 0.7:
                edges.add((h, v))
                edges.add((v, h))
    for _ in range(members * 3):
        u, v = rng.randrange(members), rng.randrange(members)
        if u != v:
            edges.add((u, v))
            if rng.random() < 0.85:
                edges.add((v, u))
    lists = {u: [] for u in range(members) if rng.random() < 0.95 or u < hubs}
    for u, v in edges:
        if u in lists:
            lists[u].append(v)
    rows = []
    for u, ids in lists.items():
        if rng.random() < 0.1:
            ids.append(u)
        if ids and rng.random() < 0.2:
            ids.append(ids[0])
        if rng.random() < 0.05:
            ids.append(members + 100 + u)
        rng.shuffle(ids)
        cut = rng.randrange(len(ids) + 1)
        rows.append((u, ids[:cut]))
        rows.append((u, ids[cut:] + [None]))
        if rng.random() < 0.1:
            rows.append((u, None))
    return rows


def brute(rows):
    members = {u for u, _ in rows}
    listed = {u: set() for u in members}
    for u, ids in rows:
        for v in ids or []:
            if v is not None:
                listed[u].add(v)
    adj = {u: set() for u in members}
    for u in members:
        for v in listed[u]:
            if v != u and v in members and u in listed[v]:
                adj[u].add(v)
    return members, listed, adj


@pytest.fixture(scope="module", params=[1, 2])
def case(request, tmp_path_factory):
    rows = random_links(request.param)
    folder = write_tables(str(tmp_path_factory.mktemp(f"g{request.param}")), member_links=rows)
    return folder, brute(rows)


def test_mutual_counts(spark, case):
    folder, (members, listed, adj) = case
    expected = sorted((u, v, len(listed[u] & listed[v])) for u in adj for v in adj[u]
                      if u < v and listed[u] & listed[v])
    assert sorted(rows_of(friends.mutual_friend_counts(spark, folder))) == expected


def test_mutual_counts_without_broadcast(spark, case):
    folder, (members, listed, adj) = case
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(rows_of(friends.mutual_friend_lists(spark, folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = sorted((u, v, tuple(sorted(listed[u] & listed[v]))) for u in adj for v in adj[u]
                      if u < v and listed[u] & listed[v])
    assert got == expected


def brute_recommendations(members, listed, adj, k=10):
    expected = []
    for u in members:
        counts = {}
        for w in adj[u]:
            for v in adj[w]:
                if v != u and v not in listed[u]:
                    counts[v] = counts.get(v, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        expected += [(u, v, c, i + 1) for i, (v, c) in enumerate(best)]
    return expected
