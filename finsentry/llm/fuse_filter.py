"""Binary fuse filters: static approximate sets of 64-bit keys, about 9 bits a key.

After Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters"
(2022).  A key of the set is always found; another is found with probability
1/256.  Building and probing are vectorised with numpy.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_U = np.uint64


class FuseFilter(NamedTuple):
    """One filter: how it hashes keys and its one-byte fingerprints."""

    seed: int
    segment: int
    segments: int
    cells: bytes


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + _U(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h ^= h >> _U(shift)
        h *= _U(factor)
    return h ^ (h >> _U(33))


def _places(hashed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three cells per key, in neighbouring segments."""
    start = ((hashed >> _U(40)) * _U(segments) >> _U(24)) * _U(segment)
    inside = _U(segment - 1)
    return np.stack(
        [
            start + (hashed & inside),
            start + _U(segment) + (hashed >> _U(12) & inside),
            start + _U(2 * segment) + (hashed >> _U(24) & inside),
        ]
    ).astype(np.int64)


def _marks(hashed: np.ndarray) -> np.ndarray:
    return ((hashed ^ (hashed >> _U(37))) * _U(0x9E3779B97F4A7C15) >> _U(56)).astype(np.uint8)


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the cell that each has for itself), or None if some keys always share theirs."""
    n = places.shape[1]
    load = np.bincount(places.ravel(), minlength=size)
    which = np.zeros(size, dtype=np.int64)
    for row in places:
        np.bitwise_xor.at(which, row, np.arange(n))
    rounds, left = [], n
    alone = np.flatnonzero(load == 1)
    while len(alone):
        keys, first = np.unique(which[alone], return_index=True)
        rounds.append((keys, alone[first]))
        left -= len(keys)
        for row in places[:, keys]:
            np.subtract.at(load, row, 1)
            np.bitwise_xor.at(which, row, keys)
        touched = np.unique(places[:, keys])
        alone = touched[load[touched] == 1]
    return None if left else rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of uint64 keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << max(2, min(12, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    cells = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))) + 32
    segments = max(1, -(-cells // segment) - 2)
    for seed in range(1, 200):
        hashed = _hash(keys, seed)
        places = _places(hashed, segment, segments)
        size = (segments + 2) * segment
        rounds = _peel(places, size)
        if rounds is not None:
            break
        segments += 1 + segments // 50
    else:
        raise RuntimeError("no seed gives a binary fuse filter for these keys")
    marks, table = _marks(hashed), np.zeros(size, dtype=np.uint8)
    for chosen, own in reversed(rounds):
        a, b, c = places[:, chosen]
        # The key's own cell is still zero, so all three may be combined.
        table[own] = marks[chosen] ^ table[a] ^ table[b] ^ table[c]
    return FuseFilter(seed, segment, segments, table.tobytes())


def may_contain(fuse: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """Per key, False if it surely isn't in the filter's set."""
    hashed = _hash(keys.astype(np.uint64), fuse.seed)
    a, b, c = _places(hashed, fuse.segment, fuse.segments)
    table = np.frombuffer(fuse.cells, dtype=np.uint8)
    return (table[a] ^ table[b] ^ table[c]) == _marks(hashed)
