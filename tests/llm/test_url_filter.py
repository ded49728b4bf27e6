"""Path templates against a plain tree, and verdicts of branches that stand apart, on made-up URLs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from amity.llm import url_filter

PAGES = "page_id long, url string"


def _plain(paths, support):
    """Grow the tree of one host branch by branch."""
    found, branches = {}, {"": list(paths.items())}
    while branches:
        below = defaultdict(list)
        for branch, pages in branches.items():
            going = [(i, rest) for i, rest in pages if rest]
            found |= {i: branch for i, rest in pages if not rest}
            if len(going) < support:
                found |= {i: branch + "/**" for i, _ in going}
                continue
            counts = Counter(rest[0] for _, rest in going)
            for i, rest in going:
                below[f"{branch}/{rest[0] if counts[rest[0]] >= support else '*'}"].append((i, rest[1:]))
        branches = below
    return found


def test_templates_equal_a_plain_tree(spark):
    rng = random.Random(1)
    paths = {i: [rng.choice("ab") if d % 2 else str(rng.randrange(9 + 90 * (d > 1))) for d in range(rng.choice([0, 1, 2, 4, 6]))] for i in range(400)}
    rows = [(i, h, "/".join(["", *p])) for i, p in paths.items() for h in ("x", "y") if h == "x" or i < 30]
    found = url_filter.path_templates(spark.createDataFrame(rows, "page_id long, host string, path string"), support=8).collect()
    assert len(found) == len(rows)
    for host, own in (("x", paths), ("y", {i: p for i, p in paths.items() if i < 30})):
        assert {r.page_id: r.template for r in found if r.host == host} == _plain(own, 8)


def test_only_the_bad_part_of_a_branch_is_blocked(spark):
    # The same last segments are bad below one branch and good below the other, ten segments deep.
    deep = "/".join("abcdefgh")
    urls = [(i, f"http://s.org/{deep}/{'win' if i % 2 else 'news'}/{i}/{'x' if i % 4 < 2 else 'y'}") for i in range(400)]
    pages = spark.createDataFrame([*urls, (900, None), (901, ""), (902, "http://s.org")], PAGES)
    bad = {i: int(i % 4 == 1) for i, _ in urls}
    labels = spark.createDataFrame([(i, b) for i, b in bad.items() if i % 3], "page_id long, bad int")
    found = {r.page_id: r for r in url_filter.judged(pages, labels, {}).collect()}
    assert len(found) == 403
    assert {i for i, r in found.items() if r.verdict == "block"} == {i for i, b in bad.items() if b}
    assert found[1].template == f"/{deep}/win/*/x"


def test_no_pages(spark):
    assert url_filter.judged(spark.createDataFrame([], PAGES), spark.createDataFrame([], "page_id long, bad int"), {"com/": "allow"}).count() == 0
