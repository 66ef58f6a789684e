"""Vectorised 64-bit hashes of words and byte strings inside one buffer.

A string's hash is a polynomial over random codes of its bytes.  With running
sums over the buffer, the hash of any piece costs two look-ups, whatever its
length, and equal pieces have equal hashes wherever they lie.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, from a table kept per worker."""
    return _powers(base, 1 << max(16, int(n - 1).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(raw: np.ndarray) -> np.ndarray:
    """Sums for ``piece_hashes``: one more entry than bytes."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return sums


def piece_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per piece [start, end) of the buffer."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])
