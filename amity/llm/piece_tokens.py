"""SentencePiece token ids of whole texts, and the texts that the ids stand for.

Ids are found by merging symbols, as the library's byte-pair models do: of all
neighbours that form a piece, the pair with the best score is joined first, the
leftmost one of equals.  Here many words are merged at a time.  Their symbols lie
in one flat array; each round finds the best pair of every word, joins all its
occurrences in the word from the left, and closes the gaps.  Words in which no
pair is left drop out.  Where a joined piece could take part in a pair that is
no worse than itself, only the leftmost occurrence is joined in that round, so
the order of the library is kept.

Words are the stretches that no piece reaches across.  Ids of words seen before
are kept by each task, up to a fixed number.  Characters without a piece are
spelt in byte pieces.

A missing text is an empty one: the begin and the end id.  Texts of any length
are encoded whole.  Each row stands for itself, so repeated rows get equal ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
_NO_RANK = np.iinfo(np.int32).max
# Code points lie above the ids of pieces; both ends of a pair fit into one key.
_SIDE_BITS = 21


class PieceEncoder:
    """Encodes texts with the byte-pair model of a serialized SentencePiece processor."""

    KEPT, LONGEST, SLICE = 400_000, 48, 1_000_000

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.size = self.library.get_piece_size()
        kinds = self.library
        spelt = [i for i in range(size) if kinds.is_byte(i)]
        if len(spelt) != 256 or any(kinds.is_unused(i) for i in range(size)):
            raise ValueError("the model needs byte pieces and no unused pieces")
        self.byte_ids = np.zeros(256, np.int64)
        for i in spelt:
            self.byte_ids[int(kinds.id_to_piece(i)[3:-1], 16)] = i
        pieces = {kinds.id_to_piece(i): i for i in range(size)
                  if not (kinds.is_byte(i) or kinds.is_control(i) or kinds.is_unknown(i))}
        self._set_symbols(pieces)
        self._set_pairs(pieces)
        self._set_words(pieces)
        self.known: dict[str, int] = {}
        self._forget()

    def _set_symbols(self, pieces: dict[str, int]) -> None:
        """The symbol of each character: its piece, or its code point above all pieces."""
        self.symbol = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i

    def _set_pairs(self, pieces: dict[str, int]) -> None:
        """All pairs of symbols that form a piece, by key, with the rank of its score."""
        def side(text: str) -> int | None:
            return int(self.symbol[ord(text)]) if len(text) == 1 else pieces.get(text)

        scores = {i: self.library.get_score(i) for p, i in pieces.items() if len(p) > 1}
        rank_of_score = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = {i: rank_of_score[s] for i, s in scores.items()}
        found = [(a << _SIDE_BITS | b, i, a, b) for p, i in pieces.items() for cut in range(1, len(p))
                 if (a := side(p[:cut])) is not None and (b := side(p[cut:])) is not None]
        found.sort()
        self.keys = np.array([k for k, *_ in found] + [1 << 62], np.int64)
        self.joined = np.array([i for _, i, *_ in found] + [0], np.int64)
        self.ranks = np.array([rank[i] for _, i, *_ in found] + [_NO_RANK], np.int32)
        # Ranks of pieces that could go on at once to a pair at least as good.
        self.alone = np.zeros(len(rank_of_score) + 1, bool)
        for _, i, a, b in found:
            for end in (a, b):
                if rank.get(end, -1) >= rank[i]:
                    self.alone[rank[end]] = True

    def _set_words(self, pieces: dict[str, int]) -> None:
        """The pattern of words: no piece reaches from another character to a space after it."""
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            self.word = re.compile(r"(?s).+")
            return
        longest = max((len(p) for p in pieces if set(p) == {SPACE}), default=1)
        run = np.full(4 * longest, self.symbol[ord(SPACE)])
        # Long runs of spaces are cut into their longest pieces where merging gives just these.
        whole = len(self.merge(run, np.array([0]))[0]) == 4
        block = f"{SPACE}{{{longest}}}(?={SPACE})|" if whole else ""
        self.word = re.compile(f"{block}{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols and the piece it forms."""
        keys = left << _SIDE_BITS | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK).astype(np.int32), self.joined[at]

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join symbols until no pair is left: the final symbols, and how many each word has.

        ``starts`` holds the place of each word's first symbol; no word is empty.
        """
        first, place = starts, np.arange(len(symbols))
        lengths = np.diff(starts, append=len(symbols))
        symbols, last = symbols.copy(), np.zeros(len(symbols), bool)
        last[starts + lengths - 1] = True
        rank, piece = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[last] = _NO_RANK
        final = []
        while len(symbols):
            best = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            going = best < _NO_RANK
            if not going.all():
                stays = np.repeat(going, lengths)
                final.append((place[~stays], symbols[~stays]))
                place, symbols, last, rank, piece = (x[stays] for x in (place, symbols, last, rank, piece))
                best, lengths = best[going], lengths[going]
                if not len(symbols):
                    break
            word = np.repeat(np.arange(len(lengths)), lengths)
            chosen = np.flatnonzero(rank == best[word])
            # Pairs that overlap form a run; every other one of it is joined, from the left.
            order = np.arange(len(chosen))
            opens = np.diff(chosen, prepend=-2) > 1
            chosen = chosen[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
            leftmost = np.diff(word[chosen], prepend=-1) > 0
            chosen = chosen[leftmost | ~self.alone[rank[chosen]]]
            symbols[chosen], last[chosen] = piece[chosen], last[chosen + 1]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            lengths = lengths - np.bincount(word[chosen], minlength=len(lengths))
            at = chosen - np.arange(len(chosen))
            place, symbols, last, rank, piece = (x[stays] for x in (place, symbols, last, rank, piece))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = _NO_RANK
            changed = changed[~last[changed]]
            rank[changed], piece[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        place, symbols = (np.concatenate(x) for x in zip(*final)) if final else (place, symbols)
        order = np.argsort(place)
        return symbols[order], np.bincount(np.searchsorted(first, place, "right") - 1, minlength=len(first))

    def _forget(self) -> None:
        self.known.clear()
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids behind those known."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, counts = self.merge(self.symbol[characters], np.cumsum(sizes) - sizes)
        spelt = symbols >= self.size
        data = "".join(map(chr, symbols[spelt] - self.size)).encode()
        code = symbols - self.size
        times = np.where(spelt, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids, bytewise = np.repeat(symbols, times), np.repeat(spelt, times)
        ids[bytewise] = self.byte_ids[np.frombuffer(data, np.uint8)]
        ends = np.concatenate([[0], np.cumsum(times)])[np.cumsum(counts)]
        self.known.update(zip(words, range(len(self.bounds) - 1, len(self.bounds) - 1 + len(words))))
        self.bounds = np.concatenate([self.bounds, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end."""
        words = [self.word.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.known) > self.KEPT or len(self.ids) > 8 * self.KEPT:
            self._forget()
        waiting, size = [], 0
        for new in set().union(*words) - self.known.keys():
            waiting.append(new)
            size += len(new)
            if size >= self.SLICE:
                self._learn(waiting)
                waiting, size = [], 0
        if waiting:
            self._learn(waiting)
        return [self._gathered(np.fromiter(map(self.known.__getitem__, w), np.int64, len(w))) for w in words]

    def _gathered(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of known words one after another."""
        begin = self.bounds[numbers]
        sizes = self.bounds[numbers + 1] - begin
        shift = begin - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def _slices(texts: list[str | None], most: int) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters, or one longer text."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def piece_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row of ``docs``, from its ``text``.

    ``ids`` holds the begin id, the text's ids and the end id as little-endian
    32-bit integers in one binary value; ``decoded`` is the text that the
    library makes of them.  The model file is read where the job starts and
    sent to the tasks.  Other columns of ``docs`` are not read.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        begin, end = [encoder.library.bos_id()], [encoder.library.eos_id()]
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1).to_pylist(), encoder.SLICE):
                ids = [np.concatenate([begin, i, end]).astype("<u4") for i in encoder.encode(texts)]
                decoded = [encoder.library.decode(i.tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
