"""64-bit hashes of the words of many texts at once, without a loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm.batches import utf8

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWERED = BYTES.copy()
LOWERED[65:91] = BYTES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(int(base), done, 1 << 64))
        np.multiply(out[:n - done][:done], step, out=out[done: 2 * done])
        done *= 2
    return out


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values``, each multiplied by the power of ``BASE`` of its place.

    The part between two places, divided by the power of the first, is a hash of
    what stands there and does not depend on where it stands.
    """
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=out[1:])
    return out


def word_hashes(texts: pa.Array, lower: bool = False,
                of_words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (and in all).

    Words are runs without blank, tab or line ends, or, with ``of_words``, of the bytes
    that it marks among all 256. With ``lower``, A-Z count as a-z.
    """
    data, at = utf8(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4) if of_words is None else of_words[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first = at[:-1][at[:-1] < len(data)]
    begins[first] = inside[first + 1]
    last = at[1:][at[1:] > 0] - 1
    ends[last] = inside[last + 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = _sums((LOWERED if lower else BYTES)[data])
    hashes = mix((sums[stops] - sums[starts]) * _powers(INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, at)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums = _sums(words)
    return mix((sums[length:] - sums[:len(sums) - length]) * _powers(INVERSE, len(sums) - length))
