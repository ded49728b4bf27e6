"""A factorisation machine that scores the quality of whole texts.

A text is described by its words, hashed into a fixed number of slots with
damped and normalised counts, by the structure of its bytes and words (case,
digits, punctuation, line lengths, repetition) and by its length.  The
machine weighs every feature and, through a short vector per feature, every
pair of features.  By the sum-of-squares identity the pairs cost one pass:
``sum_{i<j} <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2``.

It is fitted on at most ``sample`` labelled texts, chosen by a hash of their
ids; all texts are scored.  An empty or missing text is scored by its length
and structure features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import byte_views, shingle_set, word_hashes

_WORD_BITS, _BINS, _STATISTICS = 13, 24, 12
FEATURES = (1 << _WORD_BITS) + _BINS * _STATISTICS

_LINE, _UPPER, _LOWER, _DIGIT, _OTHER, _MARK, _SPACE = range(7)
_KIND = np.full(256, _MARK, dtype=np.int64)
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = _SPACE
_KIND[0x0A] = _LINE
_KIND[ord("A"):ord("Z") + 1] = _UPPER
_KIND[ord("a"):ord("z") + 1] = _LOWER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[128:] = _OTHER


def features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: hashed words, then one bin of each statistic."""
    words = word_hashes(data)
    slots, counts = np.unique(words >> np.uint64(64 - _WORD_BITS), return_counts=True)
    values = np.log1p(counts)
    kinds = np.bincount(_KIND[data], minlength=7)
    letters = max(1, kinds[_UPPER] + kinds[_LOWER])
    n, size = max(1, len(words)), max(1, len(data))
    per_line = n / (kinds[_LINE] + 1)
    shares = np.array([
        kinds[_UPPER] / letters, kinds[_DIGIT] / size, 4 * kinds[_MARK] / size, kinds[_OTHER] / size,
        len(slots) / n, len(shingle_set(words, 3)) / n, counts.max(initial=0) / n,
        np.count_nonzero(words[1:] == words[:-1]) / n, np.log2(size) / _BINS, np.log2(per_line + 1) / 16,
        size / n / 24, 4 * np.count_nonzero(data == ord("|")) / size])
    bins = np.minimum(np.sqrt(np.clip(shares, 0, 1)) * _BINS, _BINS - 1).astype(np.int64)
    places = (1 << _WORD_BITS) + np.arange(_STATISTICS) * _BINS + bins
    return (np.concatenate([slots.astype(np.int64), places]),
            np.concatenate([values / max(1e-9, np.sqrt((values ** 2).sum())), np.full(_STATISTICS, 0.5)]))


class FactorisationMachine:
    """Weights and factor vectors of all features; scores lie between 0 and 1."""

    def __init__(self, factors: int = 8, seed: int = 0):
        self.weights = np.zeros((FEATURES, factors + 1))
        self.weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, factors))
        self.bias = 0.0

    def _sums(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.weights[places] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(parts[:, 1:] ** 2, starts)).sum(axis=1) / 2
        return parts, sums, 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] + pairs, -30, 30)))

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The score of each described text."""
        if not rows:
            return np.empty(0)
        sizes = np.array([len(p) for p, _ in rows])
        return self._sums(np.concatenate([p for p, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum(sizes) - sizes)[2]

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, batch: int = 128,
            rate: float = 0.02, decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Minimise the logistic loss by Adam steps over shuffled batches."""
        order = np.random.default_rng(seed)
        mean, square, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            shuffled = order.permutation(len(rows))
            for at in range(0, len(rows), batch):
                chosen = shuffled[at:at + batch]
                sizes = np.array([len(rows[i][0]) for i in chosen])
                places = np.concatenate([rows[i][0] for i in chosen])
                values = np.concatenate([rows[i][1] for i in chosen])
                parts, sums, scores = self._sums(places, values, np.cumsum(sizes) - sizes)
                error = np.repeat((scores - labels[chosen]) / len(chosen), sizes)
                slope = np.repeat(sums, sizes, axis=0) - parts
                slope[:, 0] = 1
                slope *= (error * values)[:, None]
                gradient = np.stack([np.bincount(places, slope[:, f], FEATURES) for f in range(slope.shape[1])], axis=1)
                gradient += decay * self.weights
                step += 1
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                self.weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                self.bias -= rate * float((scores - labels[chosen]).mean())
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> FactorisationMachine:
    """A machine fitted on up to ``sample`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) and their texts.

    Without labelled texts every score is near one half.
    """
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(data) for data in byte_views(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([p for p, _ in rows], pa.list_(pa.int64())),
                 pa.array([v for _, v in rows], pa.list_(pa.float64()))], names=["doc_id", "quality", "places", "values"])

    # The labelled rows are at most ``sample``, so they are sent to the texts.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(describe, "doc_id long, quality double, places array<long>, values array<double>").toArrow())
    rows = rows.sort_by("doc_id")
    described = list(zip((p.values.to_numpy() for p in rows["places"]), (v.values.to_numpy() for v in rows["values"])))
    return FactorisationMachine().fit(described, rows["quality"].to_numpy())


def scored(docs: DataFrame, machine: FactorisationMachine, column: str = "score") -> DataFrame:
    """``docs`` with the machine's score of ``text`` in ``column``, which it replaces; all other columns are kept.

    Every row is scored for itself, so rows that repeat a ``doc_id`` count as any others.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    at, names = docs.columns.index("text"), [*docs.columns, column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score([features(data)])[0] for data in byte_views(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=names)

    return docs.mapInArrow(score, docs.withColumn(column, F.lit(0.0)).schema)
