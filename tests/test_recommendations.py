"""ALS business recommendations on a small made-up review table."""

from __future__ import annotations

import random
from amity.plans import reviews
from tests.helpers import write_tables


def _made_up_reviews():
    # Made-up reviews: 30 reviewers over 40 businesses; reviewer r0 reviews 36 of
    # them (a heavy reviewer), some reviews are re-delivered copies, one rating is invalid.
    rng = random.Random(4)
    businesses = [f"b{i:02d}" for i in range(40)]
    rows, n = [], 0
    for u in range(30):
        chosen = businesses[:36] if u == 0 else rng.sample(businesses, rng.randrange(2, 12))
        for b in chosen:
            n += 1
            rows.append((f"r{n}", f"u{u}", b, float(rng.randrange(1, 6))))
    rows += rows[:5]
    rows.append((f"r{n + 1}", "u1", "b39", 0.0))
    return businesses, rows


def _check(got, businesses, rows, k):
    reviewed = {}
    for _, u, b, _ in rows:
        reviewed.setdefault(u, set()).add(b)
    per_user = {}
    for r in got:
        per_user.setdefault(r["user_id"], []).append(r)
    assert set(per_user) == set(reviewed)
    for u, recs in per_user.items():
        assert not {r["business_id"] for r in recs} & reviewed[u]
        assert sorted(r["rank"] for r in recs) == list(range(1, len(recs) + 1))
        assert len(recs) == min(k, len(set(businesses) - reviewed[u]))
        by_rank = sorted(recs, key=lambda r: r["rank"])
        assert all(a["score"] >= b["score"] for a, b in zip(by_rank, by_rank[1:]))


def _brute_also_reviewed(rows, k):
    reviewers = {}
    for _, u, b, _ in rows:
        if u != "":
            reviewers.setdefault(b, set()).add(u)
    out = []
    for b, mine in reviewers.items():
        shared = {c: len(mine & theirs) for c, theirs in reviewers.items() if c != b and mine & theirs}
        best = sorted(shared.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(b, c, n, i + 1) for i, (c, n) in enumerate(best)]
    return sorted(out)


def test_businesses_also_reviewed(spark, tmp_path):
    # Made-up reviews: one reviewer of almost every business, a few busy reviewers,
    # an empty reviewer token, ids starting with '-' and '_', and re-delivered copies.
    rng = random.Random(8)
    businesses = [f"b{i:02d}" for i in range(30)] + ["-x1", "_x2"]
    rows, n = [], 0
    for u in range(25):
        count = 30 if u == 0 else (12 if u < 4 else rng.randrange(1, 6))
        for b in rng.sample(businesses, count):
            n += 1
            rows.append((f"r{n}", f"u{u}", b, float(rng.randrange(1, 6))))
    rows += [(f"r{n + i}", "", b, 3.0) for i, b in enumerate(businesses[:10], start=1)]
    rows += rows[:7]
    folder = write_tables(str(tmp_path), review_records=rows)
    for heavy_degree, k in ((1000, 10), (10, 3), (4, 5)):
        got = reviews.businesses_also_reviewed(spark, folder, k=k, heavy_degree=heavy_degree)
        assert got.columns == ["business_id", "other_business_id", "shared_reviewers", "rank"]
        assert sorted(tuple(r) for r in got.collect()) == _brute_also_reviewed(rows, k)
