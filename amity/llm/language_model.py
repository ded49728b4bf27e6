"""A bigram language model in an Elias-Fano trie, learnt from a corpus and used to score texts.

Words and one end token per document are counted over all training texts.
The model interpolates bigrams with single words by absolute discounting:
``P(w | h) = (c(h w) - d) / c(h) + left(h) P(w)``, without the first part for
unseen bigrams, with ``P(w) = (c(w) + 1) / (N + V + 1)`` and with ``left(h)`` for what the
bigrams of h leave: ``d`` times their number over ``c(h)``.

The trie is split by context word into parts of about equal size, whose number
grows with the corpus; no count is left out at any size.  Texts are read in batches of a
million words.  A batch sends each part one row: the words and bigrams of that
part that it holds, each once, with their counts in training texts.  The part
adds up the rows of all batches, builds its trie, and answers every row with the
counts of its words and a byte for each bigram.  The answers go back to the
batch, which adds up the scores of its texts.

The first level of a part holds its words in order.  The second holds the
words that follow each, offset by the number of their context, as one
increasing sequence: low bits packed, high bits kept as the starts of equal
ranges.  A bigram is found by searching its range for the successor of its
value; its discounted probability is quantised to a byte.

A missing or empty text is a lone end token.  Very long texts are scored whole, in a batch
of their own if need be, and every row for itself, whatever its ``doc_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity import config
from amity.llm.words import byte_views, mix, word_hashes

_END = mix(np.array([1 << 40]))
_DISCOUNT = 0.75
# Log10 of a probability per step of its byte; 0 stands for an unseen bigram.
_STEP = 12 / 254
_FOLLOWER_BITS = 32


class PackedSequence:
    """An increasing sequence of 64-bit numbers: packed low bits below the starts of equal ranges."""

    def __init__(self, values: np.ndarray, universe: int):
        self.size = len(values)
        self.bits = max(0, int(np.log2(max(1, 4 * universe // max(1, len(values))))))
        ranges = (universe >> self.bits) + 2
        self.starts = np.searchsorted(values >> self.bits, np.arange(ranges)).astype(np.uint32)
        low = values & ((1 << self.bits) - 1)
        # Blocks of a multiple of eight numbers end on a whole byte.
        blocks = np.split(low, range(1 << 16, len(low), 1 << 16))
        packed = np.concatenate([np.packbits(((b[:, None] >> np.arange(self.bits)) & 1).astype(np.uint8), bitorder="little")
                                 for b in blocks])
        self.low = np.concatenate([packed, np.zeros(8, np.uint8)])

    def _low(self, at: np.ndarray) -> np.ndarray:
        """The low bits of the numbers at the given places."""
        first = at * self.bits
        byte = first >> 3
        found = np.zeros(len(at), np.int64)
        for k in range(6):
            found |= self.low[byte + k].astype(np.int64) << (8 * k)
        return (found >> (first & 7)) & ((1 << self.bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1: its successor by halving its range."""
        high, wanted = values >> self.bits, values & ((1 << self.bits) - 1)
        low, end = self.starts[high].astype(np.int64), self.starts[high + 1].astype(np.int64)
        stop = end.copy()
        active = np.flatnonzero(low < end)
        while len(active):
            middle = (low[active] + end[active]) >> 1
            less = self._low(middle) < wanted[active]
            low[active[less]] = middle[less] + 1
            end[active[~less]] = middle[~less]
            active = active[low[active] < end[active]]
        inside = low < stop
        inside[inside] = self._low(low[inside]) == wanted[inside]
        return np.where(inside, low, -1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the sum of their counts; keys never counted are left out."""
    seen = counts > 0
    keys, counts = keys[seen], counts[seen].astype(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class TriePart:
    """The words of one part with their counts, and the bigrams that they begin with quantised probabilities.

    ``words`` and ``counts`` may repeat words.  ``contexts`` and ``followers``
    hash the two words of each bigram, which may repeat as well.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, followers: np.ndarray, times: np.ndarray):
        self.words, self.counts = _summed(words, counts)
        seen = times > 0
        values, sums = _summed(self._values(self.numbers(contexts[seen]), followers[seen]), times[seen])
        owners = values >> _FOLLOWER_BITS
        self.followers = np.bincount(owners, minlength=len(self.words))
        self.pairs = PackedSequence(values, max(1, len(self.words)) << _FOLLOWER_BITS)
        probability = (sums - _DISCOUNT) / self.counts[owners]
        self.codes = np.clip(1 + np.round(-np.log10(probability) / _STEP), 1, 255).astype(np.uint8)

    @staticmethod
    def _values(numbers: np.ndarray, followers: np.ndarray) -> np.ndarray:
        return numbers << _FOLLOWER_BITS | followers.astype(np.int64)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the first level, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def answer(self, words: np.ndarray, spans: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The count of each word and of its different followers, and the byte of each bigram.

        The first ``spans[0]`` of ``followers`` belong to the first word, and so on.
        """
        numbers = self.numbers(words)
        known = numbers >= 0
        counts, different = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[known], different[known] = self.counts[numbers[known]], self.followers[numbers[known]]
        owners, codes = np.repeat(numbers, spans), np.zeros(len(followers), np.uint8)
        asked = np.flatnonzero(owners >= 0)
        if self.pairs.size and len(asked):
            at = self.pairs.find(self._values(owners[asked], followers[asked]))
            codes[asked[at >= 0]] = self.codes[at[at >= 0]]
        return counts, different, codes


def _packed(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers as bytes, all lowest bytes first, so that compression finds the empty ones."""
    values = np.ascontiguousarray(values, dtype=kind)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: str = "<u4") -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _distinct_pairs(numbers: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different bigrams of texts that follow each other, where in it each lies, and which one each token ends."""
    inner = np.ones(len(numbers), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs, which = np.unique(numbers[at - 1] * width + numbers[at], return_inverse=True)
    return pairs, at, which


# Rows between batches and parts.  ``part`` is negative for the row that holds a batch's own texts.
_ROWS = "batch long, part long, ids array<long>, words binary, counts binary, spans binary, followers binary, times binary"
_ANSWERS = _ROWS + ", tokens long, types long"


def _record(columns: str, *rows: tuple) -> pa.RecordBatch:
    types = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    fields = [c.split(" ") for c in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _asked(docs: DataFrame, parts: int, batch_tokens: int) -> DataFrame:
    """What each batch of texts asks of each part, and a row with the batch's own texts."""
    def asked(number: int, ids: list, texts: list[np.ndarray], learnt: list[bool]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        starts, tokens = np.cumsum(sizes) - sizes, np.concatenate(texts)
        words, numbers = np.unique(tokens, return_inverse=True)
        weight = np.repeat(np.array(learnt, float), sizes)
        pairs, at, which = _distinct_pairs(numbers, starts, len(words))
        counts = np.bincount(numbers, weight, len(words))
        times = np.bincount(which, weight[at], len(pairs))
        contexts, followers = pairs // len(words), words[pairs % len(words)] & np.uint64((1 << _FOLLOWER_BITS) - 1)
        spans = np.bincount(contexts, minlength=len(words))
        # Words are in the order of their hashes, so every part is a stretch of them.
        edges = np.searchsorted((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        ends = np.searchsorted(contexts, edges)
        rows = [(number, p, None, _packed(words[a:b], "<u8"), _packed(counts[a:b]), _packed(spans[a:b]), _packed(followers[c:d]), _packed(times[c:d]))
                for p, (a, b, c, d) in enumerate(zip(edges, edges[1:], ends, ends[1:])) if b > a]
        return _record(_ROWS, (number, -1 - (number + (number >> 32)) % parts, ids, _packed(numbers), _packed(sizes), None, None, None), *rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, texts, learnt = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for doc_id, data, learn in zip(batch.column(0).to_pylist(), byte_views(batch.column(1)), batch.column(2).to_pylist()):
                ids.append(doc_id)
                texts.append(np.concatenate([word_hashes(data), _END]))
                learnt.append(learn)
                held += len(texts[-1])
                if held >= batch_tokens:
                    yield asked(number, ids, texts, learnt)
                    number, held, ids, texts, learnt = number + 1, 0, [], [], []
        if texts:
            yield asked(number, ids, texts, learnt)

    return docs.mapInArrow(ask, _ROWS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield tuple(column[at].as_py() for column in batch.columns)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the trie of each part from all that was asked of it, and answer every batch."""
    for part, rows in groupby(_rows(batches), key=lambda row: row[1]):
        if part < 0:
            for row in rows:
                yield _record(_ANSWERS, (*row, None, None))
            continue
        asked = [(batch, _unpacked(words, "<u8"), *map(_unpacked, rest)) for batch, _, _, words, *rest in rows]
        words, counts, followers, times = (np.concatenate([a[k] for a in asked]) for k in (1, 2, 4, 5))
        contexts = np.concatenate([np.repeat(a[1], a[3]) for a in asked])
        trie = TriePart(words, counts, contexts, followers, times)
        del words, counts, followers, times, contexts
        yield _record(_ANSWERS, (-1, part, *[None] * 6, int(trie.counts.sum()), len(trie.words)))
        for batch, words, _, spans, followers, _ in asked:
            counts, different, codes = trie.answer(words, spans, followers)
            yield _record(_ANSWERS, (batch, part, None, None, _packed(counts, "<u8"), _packed(different), codes.tobytes(), None, None, None))


def language_scores(docs: DataFrame, learnt: Column, part_bytes: int = 16 << 20, batch_tokens: int = 1_000_000) -> DataFrame:
    """``docs``' ``doc_id`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows of ``docs`` (``doc_id``, ``text``) for which ``learnt``
    is true.  ``n_known`` counts tokens that occur in them; ``base_score`` sums
    ``log10 P(w)`` and ``score`` is the model's log10 probability of the text.
    ``part_bytes`` of text give one part of the trie; results do not depend on it.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    folder = f"{config.checkpoint_dir(spark)}/language-model-{uuid.uuid4().hex}"
    # One task per part; the rows with texts are dealt over all of them.
    own = F.when(F.col("part") < 0, -1 - F.col("part")).otherwise(F.col("part"))
    (_asked(rows, parts, batch_tokens).repartitionById(parts, own.cast("int")).sortWithinPartitions("part")
     .mapInArrow(_answer, _ANSWERS).write.option("compression", "zstd").parquet(folder))
    answers = spark.read.schema(_ANSWERS).parquet(folder)
    total, distinct = answers.where("batch = -1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    scale = float(np.log10(total + distinct + 1))

    def scored(own: tuple, answers: list[tuple]) -> pa.RecordBatch:
        ids, numbers, sizes = own[2], _unpacked(own[3]).astype(np.int64), _unpacked(own[4]).astype(np.int64)
        counts = np.concatenate([_unpacked(a[4], "<u8") for a in answers]).astype(np.int64)
        different = np.concatenate([_unpacked(a[5]) for a in answers])
        codes = np.concatenate([np.frombuffer(a[6], np.uint8) for a in answers])
        starts = np.cumsum(sizes) - sizes
        single = np.log10(counts + 1.0) - scale
        left = np.where(counts > 0, _DISCOUNT * different / np.maximum(counts, 1), 1.0)
        _, at, which = _distinct_pairs(numbers, starts, len(counts))
        chosen = codes[which]
        seen = np.where(chosen > 0, 10 ** (-_STEP * (chosen - 1.0)), 0.0)
        scores = single[numbers]
        base = np.add.reduceat(scores, starts)
        scores[at] = np.log10(np.minimum(1.0, seen + left[numbers[at - 1]] * 10 ** scores[at]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(np.add.reduceat((counts > 0)[numbers].astype(np.int64), starts)),
             pa.array(np.full(len(ids), total, np.int64)), pa.array(base), pa.array(np.add.reduceat(scores, starts))],
            names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[0]):
            # The row with the texts has a negative part, so it comes first; the parts follow in order.
            yield scored(next(rows), list(rows))

    return (answers.where("batch >= 0").drop("tokens", "types").repartition("batch").sortWithinPartitions("batch", "part")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
