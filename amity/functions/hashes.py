"""Hashes of whole numpy arrays that agree with Spark's functions of the same name."""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(numbers: np.ndarray, seed: np.ndarray | int = 42) -> np.ndarray:
    """``F.xxhash64`` of a bigint column; of two columns, with the hash of the first as ``seed``."""
    h = np.atleast_1d(np.asarray(seed, np.int64)).view(np.uint64) + _P5 + np.uint64(8)
    h = h ^ (_turned(np.ascontiguousarray(numbers, np.int64).view(np.uint64) * _P2, 31) * _P1)
    h = _turned(h, 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return (h ^ (h >> np.uint64(32))).view(np.int64)
