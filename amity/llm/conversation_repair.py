"""Cheapest repairs of conversations whose turns are missing, empty, repeated, cut off or in the wrong role.

A good conversation alternates user and assistant, starts with the user after
at most one system turn, and ends with the assistant; an empty one is good too.
Every turn is kept (free), given another role (3) or deleted (4), and empty
turns are inserted (3).  Blank turns and repeats must be deleted; a turn
that is cut off costs 3 more if it stays.  Of equally cheap repairs, the one
whose edits, written D, I, K and R, come first in the alphabet is taken.

A conversation's signature has one letter per turn, for its role and fault.
Signatures are read from the end, so that conversations share the nodes of one
graph: endings that cost the same from every state of the grammar, up to a
constant, are one node.  What the rest of a conversation costs, and the edit
that begins its best repair, is worked out once for each node and state.

Turns follow each other by ``turn``, missing ones first; ties go by role, then
by a hash of the text.  Missing roles and texts count as one space, rows without a
``conv_id`` as one conversation.  Texts are read one at a time and never held
for a whole conversation, however long; only a hash and a letter per turn are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.words import WORD_PATTERN
from amity.sinks.tables import materialize

# States of the grammar: nothing yet, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = [USER, USER, ASSISTANT, USER]
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_RANK = "DIKR"
# Per state: the cost of the rest, the next edit and the state that it leads to.
Node = tuple[tuple[int, str, int], ...]
_END: Node = ((0, "", START), (6, "I", USER), (3, "I", ASSISTANT), (0, "", ASSISTANT))


class RepairGraph:
    """The shared endings of all signatures, with the best edit in each state of the grammar."""

    def __init__(self):
        self.before: dict[tuple[str, Node], tuple[int, Node]] = {}

    @staticmethod
    def _node(letter: str, rest: Node) -> Node:
        """The best edit of one turn in every state, before a known ending."""
        found = []
        for state in range(4):
            options = [(rest[state][0] + 4, "D", state)]
            if letter != "x":
                cut, role = 3 * letter.isupper(), letter.lower()
                due = _NEXT[state]
                options.append((rest[due][0] + cut + 3, "R", due))
                if role == "s" and state == START:
                    options.append((rest[SYSTEM][0] + cut, "K", SYSTEM))
                elif role == "ua"[due - USER]:
                    options.append((rest[due][0] + cut, "K", due))
            found.append(options)

        def best(options: list) -> tuple[int, str, int]:
            return min(options, key=lambda o: (o[0], _RANK.index(o[1])))

        # An inserted turn leads to another state of the same node; two in a row help the first states only.
        plain = [best(options) for options in found]
        user = best([plain[USER], (plain[ASSISTANT][0] + 3, "I", ASSISTANT)])
        assistant = best([plain[ASSISTANT], (plain[USER][0] + 3, "I", USER)])
        first = [best([plain[state], (user[0] + 3, "I", USER)]) for state in (START, SYSTEM)]
        return (*first, user, assistant)

    def edits(self, signature: str) -> tuple[int, str]:
        """The cost of the best repair and its edits."""
        node, paid, path = _END, 0, [_END]
        for letter in reversed(signature):
            if (letter, node) not in self.before:
                new = self._node(letter, node)
                least = min(cost for cost, _, _ in new)
                self.before[letter, node] = least, tuple((cost - least, edit, to) for cost, edit, to in new)
            more, node = self.before[letter, node]
            paid += more
            path.append(node)
        cost, state, found = paid + node[START][0], START, []
        while path:
            _, edit, state = path[-1][state]
            if edit != "I":
                path.pop()
            found.append(edit)
        return cost, "".join(found)


def _prepared(turns: DataFrame) -> DataFrame:
    """``turns`` without missing roles and texts, and with a hash that tells apart different ones."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("text_key"))


def _fault(text: Column) -> Column:
    """``x`` for a blank text, ``t`` for one that does not end in a full stop, exclamation or question mark."""
    return (F.when(~text.rlike(WORD_PATTERN), "x")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(""))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """The rows of each conversation next to each other, in order."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "text_key")


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id with its rows, which follow each other over any number of batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], most: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of at most ``most`` rows, or about 8 million characters."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= most or size > 8_000_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation that has turns: its faults, and the cost and edits of its best repair.

    ``gaps`` counts turn numbers missing between the first and the last.  A
    turn's first fault counts: ``blank``, ``duplicate`` (an earlier turn has its role
    and text) or ``truncated``.  ``illegal`` counts neighbours other than
    system and user, user and assistant, assistant and user.
    """
    def report(conv_id: object, rows: Iterator[tuple], graph: RepairGraph) -> tuple:
        seen, letters, first, last, numbers = set(), [], None, None, 0
        counts, illegal, previous = {"x": 0, "d": 0, "t": 0, "": 0}, 0, None
        for _, turn, role, key, fault in rows:
            if fault != "x" and (role, key) in seen:
                fault = "d"
            seen.add((role, key))
            counts[fault] += 1
            initial = role[:1]
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            letter = initial if initial in ("s", "u", "a") else "o"
            letters.append("x" if fault in ("x", "d") else letter.upper() if fault == "t" else letter)
            if turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        return (conv_id, gaps, counts["x"], counts["d"], counts["t"], illegal, *graph.edits("".join(letters)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = RepairGraph()
        yield from _batched((report(i, rows, graph) for i, rows in _conversations(batches)),
                            [c.split()[0] for c in _REPORT.split(", ")], [pa.int64()] * 7 + [pa.string()])

    rows = _prepared(turns).select("conv_id", "turn", "role", "text_key", _fault(F.col("text")).alias("fault"))
    return _in_order(rows).mapInArrow(described, _REPORT)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the turns after repair.

    ``plans`` is the result of ``repair_plans``.  The turns of a conversation
    lie next to each other in one partition, in order.  Each text passes by once.
    """
    def follow(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, _, edits, *_ = next(rows)
        state, position, at = START, 0, 0

        def emitted(edit: str, role: str, text: str) -> tuple:
            nonlocal position
            position += 1
            return conv_id, position, edit, role, text

        def inserted() -> Iterator[tuple]:
            nonlocal state, at
            while edits[at:at + 1] == "I":
                state, at = _NEXT[state], at + 1
                yield emitted("I", _ROLES[state], "")

        for _, _, _, role, text in rows:
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
            yield emitted(edit, role if edit == "K" else _ROLES[state], text)
        yield from inserted()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((row for _, rows in _conversations(batches) for row in follow(rows)),
                            ["conv_id", "position", "edit", "role", "text"], [pa.int64(), pa.int64()] + [pa.string()] * 3)

    none = F.lit(None)
    plan = plans.select("conv_id", F.lit(0).alias("kind"), "edits", none.cast("string").alias("role"), none.cast("string").alias("text"),
                        none.cast("bigint").alias("turn"), none.cast("binary").alias("text_key"))
    rows = _prepared(turns).select("conv_id", F.lit(1).alias("kind"), none.cast("string").alias("edits"), "role", "text", "turn", "text_key")
    return (_in_order(plan.union(rows), "kind").select("conv_id", "kind", "edits", "role", "text")
            .mapInArrow(repair, "conv_id long, position long, edit string, role string, text string"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the lines ``role:text`` of each conversation, straight from ``repaired_turns``."""
    def digest(conv_id: object, rows: Iterator[tuple]) -> tuple:
        total = hashlib.sha256()
        for number, (_, role, text) in enumerate(rows):
            total.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        return conv_id, total.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((digest(i, rows) for i, rows in _conversations(batches)),
                            ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()])

    return repaired.select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults, cost, edits (``audit``) and digest of the repaired turns.

    A conversation without turns has only zeros, no edits and the digest of an empty text.
    """
    plans = materialize(repair_plans(turns))
    digests = transcript_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    ids = conversations.select(F.col("conv_id").alias("asked_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(plans, F.col("asked_id").eqNullSafe(F.col("conv_id")), "left")
            .join(digests, F.col("asked_id").eqNullSafe(F.col("repaired_id")), "left")
            .select(F.col("asked_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    F.coalesce("edits", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
