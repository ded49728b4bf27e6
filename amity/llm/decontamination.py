"""Finds benchmark passages in documents, copied exactly or with a few edits.

Texts are compared as bytes, with A to Z in lower case and white space as one
space.  If a passage of m bytes occurs with at most e edits, the two share at
least ``m - 7 - 8 e`` grams of 8 bytes (the q-gram lemma), all on diagonals
that differ by at most e.  So the shared grams are counted in overlapping
bands of diagonals, the bands that reach this bound are kept, and an
alignment inside the band decides.

Passages are taken whole up to ``window`` bytes; longer ones are looked for
in overlapping windows, so that a document with a part of one is found too.
A passage under 16 bytes is too short to tell anything and is ignored, as are
missing texts.  Repeated passages are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amity.llm.words import _LOWER, _SEPARATOR, byte_views

_GRAM, _TABLE_BITS, _SHORTEST = 8, 21, 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """The text in lower case with every run of white space as one space."""
    gap = _SEPARATOR[data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return np.where(gap, np.uint8(32), _LOWER[data])[keep]


def grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as one number."""
    if len(data) < _GRAM:
        return np.empty(0, np.uint64)
    x = data.astype(np.uint64)
    x = x[:-1] | x[1:] << np.uint64(8)
    x = x[:-2] | x[2:] << np.uint64(16)
    return x[:-4] | x[4:] << np.uint64(32)


def aligned(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the text, and where that part ends.

    Only diagonals ``first`` to ``first + width`` count: text position minus passage position.
    """
    steps = np.arange(width + 1)
    padded = np.full(len(passage) + width + 1, 256, dtype=np.int16)
    low, high = max(first, 0), min(first + len(padded), len(text))
    if high > low:
        padded[low - first:high - first] = text[low:high]
    cost = np.zeros(width + 1, dtype=np.int64)
    for i, byte in enumerate(passage):
        step = cost + (padded[i:i + width + 1] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), first + best + len(passage)


class Passages:
    """An index of the 8-byte grams of a set of passages."""

    def __init__(self, items: list[tuple[int, bytes]], edit_rate: float, window: int):
        self.items, self.texts = [], []
        for item, text in items:
            text = plain_bytes(np.frombuffer(text, dtype=np.uint8))
            if len(text) and text[-1] == 32:
                text = text[:-1]
            if len(text) and text[0] == 32:
                text = text[1:]
            if len(text) < _SHORTEST:
                continue
            count = 1 if len(text) <= window else -(-2 * len(text) // window)
            for start in np.linspace(0, max(0, len(text) - window), count).astype(int):
                self.items.append(item)
                self.texts.append(text[start:start + window])
        sizes = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - _GRAM) // _GRAM)
        self.needed = sizes - _GRAM + 1 - _GRAM * self.edits
        owned = [grams(t) for t in self.texts]
        values = np.concatenate(owned) if owned else np.empty(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.grams = values[order]
        self.owner = np.repeat(np.arange(len(owned)), [len(g) for g in owned])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in owned])[order] if owned else np.empty(0, np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[self._slots(self.grams)] = True

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values * _SPREAD) >> np.uint64(64 - _TABLE_BITS)

    def _bands(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(passage, first diagonal)`` of the bands with enough shared grams."""
        values = grams(text)
        at = np.flatnonzero(self.table[self._slots(values)])
        low = np.searchsorted(self.grams, values[at], "left")
        hits = np.searchsorted(self.grams, values[at], "right") - low
        total = int(hits.sum())
        if not total:
            return
        posting = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(total)
        owner = self.owner[posting]
        band = (np.repeat(at, hits) - self.place[posting]) // (self.edits[owner] + 1)
        place = self.place[posting]
        # A band spans two steps, so each gram counts in its own band and the one before.
        marks = (owner << 40) + (1 << 39) + band
        keys, counts = np.unique(np.concatenate([marks, marks - 1]), return_counts=True)
        for key in keys[counts >= self.needed[keys >> 40]]:
            own = int(key >> 40)
            # A gram that the text repeats counts once.
            if len(np.unique(place[(marks == key) | (marks == key + 1)])) >= self.needed[own]:
                yield own, int((key & ((1 << 40) - 1)) - (1 << 39)) * int(self.edits[own] + 1)

    def find(self, data: np.ndarray) -> dict[int, tuple[int, int]]:
        """Per item in the text: fewest edits of one of its windows, and the end of that match."""
        text = plain_bytes(data)
        found: dict[int, tuple[int, int]] = {}
        for own, first in self._bands(text):
            item, passage, edits = self.items[own], self.texts[own], int(self.edits[own])
            if item in found and found[item][0] == 0:
                continue
            begin = max(first, 0)
            exact = text[begin:first + 2 * edits + 2 + len(passage)].tobytes().find(passage.tobytes())
            match = (0, begin + exact + len(passage)) if exact >= 0 else aligned(passage, text, first, 2 * edits + 1)
            if match[0] <= edits:
                found[item] = min(found.get(item, match), match)
        return found


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[int, bytes]]]:
    """The passages in blocks of at most about ``most`` bytes."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        held.append((row["item_id"], row["text"].encode()))
        size += len(held[-1][1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, window: int = 200,
                 block_bytes: int = 4_000_000) -> DataFrame:
    """``(doc_id, item_id, edits, match_end)``: the benchmark items that each document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  The benchmark is the query set: it is indexed in blocks of
    bounded size, and each block meets all documents.  ``match_end`` counts
    bytes of the document in lower case with single spaces.
    """
    schema = "doc_id long, item_id long, edits long, match_end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(Passages(block, edit_rate, window))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), item, *match) for doc, data in zip(batch.column(0), byte_views(batch.column(1)))
                        for item, match in index.value.find(data).items()]
                columns = list(zip(*rows)) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "edits", "match_end"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, window: int = 200,
                  block_bytes: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    at, schema = docs.columns.index("text"), docs.schema
    for block in _blocks(benchmark, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(Passages(block, edit_rate, window))

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.value.find(data) for data in byte_views(batch.column(at))], pa.bool_()))

        docs = docs.mapInArrow(keep, schema)
    return docs
