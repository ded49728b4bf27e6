"""The filter audit against filters that are run one after another, in every order."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from amity.llm import filter_audit

DOCS = "doc_id long, text string, source string, failing string"
LABELS = "doc_id long, quality int, toxic int, part string"


def plain_report(rows, labels):
    first, fails = {}, {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        faults = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        fails[i] = source or "", {f for f, bad in faults.items() if bad}
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    found, totals = {}, defaultdict(int)
    for part in {p for p, _ in fails.values()}:
        documents = {i: f for i, (p, f) in fails.items() if p == part}
        for order in permutations("ABCDE"):
            left = set(documents)
            for step, name in enumerate(order, 1):
                failing = {i for i, f in documents.items() if name in f}
                gone = left & failing
                left -= gone
                totals[part, name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), sum(documents[i] == {name} for i in documents), len(gone & good), len(gone & toxic)]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_report_equals_running_the_filters(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "X Y", "a#b " * 300, "É" * 40, "\U0001F600A" * 3]
    texts += [" ".join(rng.choices(["the", "Of", "x1", "$5", "né", "AB", "a\tb", *map(str, range(400))], k=k)) for k in (5, 150, 220, 260, 3000)]
    rows = [(i, rng.choice(texts), rng.choice(["web", "web", "", None, "books"]), "clash") for i in range(400)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "clash") for i in range(0, 500, 2)]
    counts = filter_audit.failure_counts(spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(labels, LABELS))
    found = filter_audit.order_report(counts).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_report(rows, labels)
    assert len(found) == 600 * len({s or "" for _, _, s, _ in rows})


def test_empty_tables_give_no_rows(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.order_report(counts).count() == 0


def test_repeated_rows_of_an_original_are_no_copies(spark):
    rows = [(1, "same", "web", ""), (1, "same", "web", ""), (2, "same", "web", "")]
    counts = filter_audit.failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, 1, 0, ""), (1, 1, 0, "")], LABELS))
    steps = filter_audit.order_report(counts).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in steps] == [(2, 1)]
