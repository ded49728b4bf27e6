"""Conversation repair against a search through all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import product

from amity.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string, edits string"


def searched_edits(signature):
    """The least (cost, edits), trying every edit of every turn."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def rest(at, state, inserted):
        found = [(0, "")] if at == len(signature) and state in ("", "a") else []
        for role, to in after[state].items():
            if role != "s" and inserted < 2:
                found.append((3, "I", at, to, inserted + 1))
            if at < len(signature) and signature[at] != "x":
                cut = 3 * signature[at].isupper()
                if signature[at].lower() == role:
                    found.append((cut, "K", at + 1, to, 0))
                if role != "s":
                    found.append((cut + 3, "R", at + 1, to, 0))
        if at < len(signature):
            found.append((4, "D", at + 1, state, 0))
        options = [f if len(f) == 2 else (f[0] + (r := rest(*f[2:]))[0], f[1] + r[1]) for f in found]
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


def test_edits_are_cheapest_and_first_in_the_alphabet():
    graph = cr.RepairGraph()
    for size in range(6):
        for letters in product("suaoSUAx" if size < 5 else "suaUx", repeat=size):
            assert graph.edits("".join(letters)) == searched_edits("".join(letters))
    nodes = len(graph.before)
    cost, edits = graph.edits("uaoUxs" * 20_000)
    assert len(edits) >= 120_000 and cost > 0
    # Long conversations add no nodes without end: endings of equal use are one.
    assert len(graph.before) < nodes + 100


def test_repaired_turns_and_report(spark):
    turns = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day.", "x"),
        (2, 5, "assistant", "All is well.", "x"), (2, 2, "user", "How is it", "x"), (2, None, "system", "Be kind.", "x"),
        (3, 0, "user", " \n", "x"), (3, 1, "user", None, "x"), (3, 1, "user", None, "x"),
        (4, 0, "user", "Again.", "x"), (4, 0, "user", "Again.", "x"), (4, 7, None, "Who?", "x"),
        (None, 1, "user", "Lost.", "x"),
    ]
    frame = spark.createDataFrame(turns, TURNS).repartition(4)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")
    found = {r.conv_id: r for r in cr.repair_report(frame, ids).collect()}
    empty = hashlib.sha256().hexdigest()

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello there.", "assistant:Good day."))
    assert tuple(found[2])[1:] == (2, 0, 0, 1, 0, 3, "KKK", digest("system:Be kind.", "user:How is it", "assistant:All is well."))
    assert tuple(found[3])[1:] == (0, 3, 0, 0, 2, 12, "DDD", empty)
    assert tuple(found[4])[1:] == (6, 0, 1, 0, 2, 7, "KDR", digest("user:Again.", "assistant:Who?"))
    assert tuple(found[5])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", digest("user:Lost.", "assistant:"))
    assert len(found) == 6


def test_long_conversation_and_empty_table(spark):
    long = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = cr.repair_report(long, long).first()
    assert (row.cost, row.audit) == (0, "K" * 30_000)
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(30_000))
    assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    none = long.limit(0)
    assert cr.repair_report(none, none).count() == 0
