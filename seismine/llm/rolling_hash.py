"""Rabin-Karp hashes of word windows, and compact binary forms of many hashes for a shuffle."""

from __future__ import annotations

import numpy as np
import xxhash

#: The rolling hash is a polynomial in this odd base, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """The Rabin-Karp hash of each run of ``window`` words, all from one running sum."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers, dtype=np.uint64)])
    # Multiplying by the powers from the far end makes the hash independent of the place.
    placed = (sums[window:] - sums[:-window]) * powers[::-1][: len(words) - window + 1]
    return _mix(placed * np.uint64(pow(BASE, -(len(words) - 1), 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def to_planes(numbers: np.ndarray, kind: str) -> bytes:
    """All first bytes, then all second bytes, and so on: planes of equal bytes compress to nothing."""
    return numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def from_planes(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(sorted_hashes: np.ndarray) -> bytes:
    """Differences of sorted hashes, whose high bytes are mostly zeros."""
    return to_planes(np.diff(sorted_hashes, prepend=np.uint64(0)), "<u8")


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(from_planes(packed, "<u8"), dtype=np.uint64)
