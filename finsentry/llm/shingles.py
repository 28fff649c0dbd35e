"""Word shingles of a text as 64-bit hashes, computed with numpy over its UTF-8 bytes.

Words are maximal runs of anything but space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lowered.  A word's hash is a polynomial
over random values of its bytes; a shingle's hash combines those of its words.
Two different shingles share a hash with probability near 2**-64.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.Generator(np.random.PCG64(20240101))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 16)
            for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the bytes before each place, from which ``span_hashes`` hashes any stretch of them."""
    n = len(data)
    _Powers.reach(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _Powers.up[:n], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; equal stretches have equal hashes wherever they stand."""
    _Powers.reach(len(sums))
    hashed = (sums[ends] - sums[starts]) * _Powers.down[starts]
    hashed ^= hashed >> _HALF
    hashed *= _MIX
    hashed ^= hashed >> _HALF
    return hashed


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in text order; without ``lower``, the case of A-Z counts."""
    encoded = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(encoded.translate(_LOWER) if lower else encoded, dtype=np.uint8)
    if len(data) == 0:
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(prefix_sums(data), edges[::2], edges[1::2])


def _factors(words: int) -> np.ndarray:
    """One odd factor for each place in a shingle."""
    return np.random.Generator(np.random.PCG64(words)).integers(1, 1 << 63, words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.

    A text with fewer words has its whole word sequence as one shingle; a text
    that is null or has no word has none.
    """
    hashed = word_hashes(text or "")
    n = len(hashed)
    if n == 0:
        return hashed
    factors = _factors(words)
    if n < words:
        return np.array([(hashed * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)], dtype=np.uint64)
    out = hashed[: n - words + 1] * factors[0]
    for k in range(1, words):
        out += hashed[k : n - words + 1 + k] * factors[k]
    out.sort()
    keep = np.ones(len(out), dtype=bool)
    np.not_equal(out[1:], out[:-1], out=keep[1:])
    return out[keep]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
