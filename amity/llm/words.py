"""Hashed words and word shingles of whole texts, vectorised over a text's bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A to Z count as a to z.  Words and
shingles are represented by 64-bit hashes.  These helpers run inside Arrow
tasks, one text at a time, so memory follows the longest text of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The same set of separators for Java and Python regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = np.asarray(values, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256))
_PLACE_CODE = mix(np.arange(1000, 1000 + (1 << 16))) | np.uint64(1)
_STEP_CODE = mix(np.arange(200_000, 200_064)) | np.uint64(1)


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield content[bounds[i]:bounds[i + 1]] if present[i] else content[:0]


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """The text in pieces of about a megabyte that never cut a word."""
    start = 0
    while len(data) - start > _CHUNK:
        gaps = np.flatnonzero(_SEPARATOR[data[start + _CHUNK:start + 2 * _CHUNK]])
        end = start + _CHUNK + int(gaps[0]) if len(gaps) else None
        if end is None:
            later = np.flatnonzero(_SEPARATOR[data[start + _CHUNK:]])
            end = start + _CHUNK + int(later[0]) if len(later) else len(data)
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every word of a text, in order."""
    found = []
    for piece in _pieces(data):
        inside = ~_SEPARATOR[piece]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        if not len(edges):
            continue
        lengths = edges[1::2] - edges[::2]
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        codes = _BYTE_CODE[_LOWER[piece[inside]]] * _PLACE_CODE[place & 0xFFFF]
        found.append(mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, sorted; a shorter text is one shingle, no word none."""
    if not len(words):
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for step in range(size):
        total += words[step:len(words) - size + 1 + step] * _STEP_CODE[step]
    return np.unique(mix(total))
