"""Token ids of whole texts in Parquet files with one list per document.

The files hold ``doc_id``, ``start``, ``n_tokens`` and the list ``tokens``, in
ascending ``doc_id`` order over all files.  Token ids are dictionary encoded
(two bytes or less each for vocabularies up to 65,536), the three numbers are
delta encoded, and row groups and pages are small enough that the page
indexes let a reader fetch a range of documents, or the numbers alone,
without touching other tokens.

A missing text is an empty one: its document holds only the end id.  Rows that
repeat a ``doc_id`` are written next to each other.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SCHEMA = "doc_id long, start long, n_tokens long, tokens array<int>"
_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


class Encoder:
    """Encodes texts with a tokenizer, keeping the ids of words seen before.

    A byte-level tokenizer splits every text before a single space, unless
    white space of any kind comes before it and after it or the text's end,
    so the ids of a text are those of its parts.  Texts with such a space, a
    double space or the string of a special token, and all texts of other
    tokenizers, are encoded whole.
    """

    # Words kept, up to so many characters each, and new words encoded in one call.
    KEPT, LONGEST, SLICE = 250_000, 48, 10_000
    INSIDE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        told = json.loads(definition)
        split = told.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not told.get("normalizer") and not told.get("truncation"))
        self.special = [t["content"] for t in told.get("added_tokens", [])]
        # Ids of tokens that begin with a space, which a byte-level vocabulary writes as this letter.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        # The tokenizer's own results are many times as large as the ids, so few are held at once.
        return [np.array(e.ids, dtype="<u4").tobytes() for part in _batches(texts, 200_000)
                for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, found in one text of all of them."""
        text = " " + " ".join(words)
        if any(s in text for s in self.special):
            return self._ids([" " + w for w in words])
        ids = np.frombuffer(self._ids([text])[0], "<u4")
        data, starts = ids.tobytes(), (4 * np.flatnonzero(self.opens[ids])).tolist()
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """The ids of new words, a slice at a time, so that few results are held at once."""
        # White space at the end of a word would run into the next one.
        single = [w for w in new if not w or w[0].isspace() or w[-1].isspace()]
        found = {}
        for words, encode in ((single, lambda part: self._ids([" " + w for w in part])), (list(new.difference(single)), self._word_ids)):
            for at in range(0, len(words), self.SLICE):
                found.update(zip(words[at:at + self.SLICE], encode(words[at:at + self.SLICE]), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        # Every part of a text but the first stands for itself with a space before it.
        firsts, rests = [], []
        for text in texts:
            whole = (not self.by_word or "  " in text or any(s in text for s in self.special) or self.INSIDE_RUN.search(text))
            first, *rest = [text] if whole else text.split(" ")
            firsts.append(first)
            rests.append(rest)
        used = set().union(*rests)
        if len(self.words) > self.KEPT:
            # Frequent words are in nearly every batch; others are learned again if they return.
            self.words = {w: self.words[w] for w in used if w in self.words}
        new = self._learn({w for w in used if w not in self.words})
        self.words.update(new)
        found = [first + b"".join(map(self.words.__getitem__, rest)) for first, rest in zip(self._ids(firsts), rests)]
        for word in new:
            if len(word) > self.LONGEST:
                del self.words[word]
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """This process's encoder, which goes on from one task to the next."""
    return Encoder(definition)


def _batches(texts: list[str | None], most: int = 2_000_000) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode ``text`` of every row of ``docs`` and write the files under ``path``.

    The tokenizer file is read where the job starts and sent to the tasks.
    ``start`` counts the ids before a document in its own file; adding the
    totals of the files before it gives its place in the whole sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(definition.value), 0
        for batch in batches:
            at = 0
            for texts in _batches(batch.column(1).to_pylist()):
                ids = [i + end for i in encoder.encode(texts)]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                  pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(start + bounds[:-1]), pa.array(sizes), tokens],
                    names=["doc_id", "start", "n_tokens", "tokens"])
                at += len(texts)
                start += int(bounds[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, _SCHEMA).write.options(**_LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start`` counted over all files, in ``doc_id`` order.

    The places come from the numbers alone; the tokens are read only if the
    caller selects them.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    files = stored.groupBy("_file").agg(F.sum("n_tokens").alias("_total"), F.min("doc_id").alias("_first"))
    before = Window.orderBy(F.asc_nulls_first("_first")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, of which there are at most as many as partitions of the sort.
    offsets = files.select("_file", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (stored.join(F.broadcast(offsets), "_file")
            .select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "tokens"))


def token_digests(stored: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of stored documents: a checksum of each document's ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            bounds = tokens.offsets.to_numpy() * 4
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
