"""Polynomial hashes of all substrings of a byte buffer, vectorised with numpy.

With ``H[i] = sum(buffer[j] * base**j for j < i)`` modulo 2**64, the hash of
``buffer[a:b]`` is ``(H[b] - H[a]) * base**-a``. It depends on the content only,
not on where it lies.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SubstringHashes:
    """Hashes of substrings of ``buffer`` (uint8), by their bounds."""

    def __init__(self, buffer: np.ndarray, base: int = BASES[0]):
        bits = max(16, int(len(buffer)).bit_length())
        self._inverse = _powers(pow(base, -1, 1 << 64), bits)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum((buffer.astype(np.uint64) + np.uint64(1)) * _powers(base, bits)[:len(buffer)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """Of every substring of this length, by its start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, by their first index."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
