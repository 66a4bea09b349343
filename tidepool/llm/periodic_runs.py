"""Runs of words that repeat themselves: phrases written over and over.

A run is a stretch of words in which every word equals the one a period further on,
at least two periods long and as long as the text allows. Short periods are found by
comparing the text with itself. Longer ones are found scale by scale: at scale t, a
hash picks positions by the words around them, so the same words are picked wherever
they stand (a string synchronising set). Two picked positions with the same 2 t words
at a distance from 3 t to 6 t propose that distance as a period. Stretches with a
period of t / 3 or less pick no positions. They are known from the scales before, and
where two of them with the same period meet out of step, they propose the remaining
periods. Each proposal is extended to both sides, which settles where the run ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.batches import add_columns
from tidepool.llm.words import BASE, mix, word_hashes

LEAST_LENGTH = 12
# The scales start at 2 ** FIRST words; periods below three times that are compared directly.
FIRST = 2
# Names are kept for stretches of 1, 4, 16, ... up to 4 ** STEPS words.
STEPS = 5
NEVER = np.uint64(2**64 - 1)


class Stretches:
    """Names for the stretches of a list of words; equal stretches have equal names."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.levels = {0: words}
        for k in range(0, 2 * STEPS, 2):
            if 4 << k <= self.n:
                self.levels[k + 2] = self._longer(self.levels[k], k, k + 2)

    @staticmethod
    def _longer(names: np.ndarray, k: int, to: int) -> np.ndarray:
        for j in range(k, to):
            names = mix(names[:len(names) - (1 << j)] * BASE + names[1 << j:])
        return names

    def names(self, k: int, stop: int) -> np.ndarray:
        """Names of all stretches of 2 ** k words within the first ``stop`` words."""
        known = max(j for j in self.levels if j <= k)
        return self._longer(self.levels[known][:max(0, stop - (1 << known) + 1)], known, k)

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from places ``i`` and ``j`` on (``back``: before them) are the same."""
        length = np.zeros(len(i), np.int64)
        for k in sorted(self.levels, reverse=True):
            size, names = 1 << k, self.levels[k]
            left = np.arange(len(i))
            while len(left):
                reach = length[left] + size if back else -length[left]
                x, y = i[left] - reach, j[left] - reach
                inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
                left, x, y = left[inside], x[inside], y[inside]
                left = left[names[x] == names[y]]
                length[left] += size
        return length


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:len(values) - step], values[step:])
        covered += step
    return values


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) with each stretch once, under its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs with periods below three times the first scale."""
    found = [np.zeros((0, 3), np.int64)]
    for p in range(1, min(3 << FIRST, len(words))):
        same = np.zeros(len(words) - p + 2, bool)
        same[1:-1] = words[p:] == words[:-p]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + p
        # Stretches of three periods are needed later, even if they are short.
        long = ends - starts >= min(3 * p, max(LEAST_LENGTH, 2 * p))
        found.append(np.stack([starts[long], ends[long], np.full(long.sum(), p)], 1))
    return _smallest_periods(np.concatenate(found))


def _picked_pairs(stretches: Stretches, k: int, stop: int, runs: np.ndarray) -> np.ndarray:
    """Proposals (place, period) from positions picked at scale 2 ** k."""
    scale = 1 << k
    names, contexts = stretches.names(k, stop), stretches.names(k + 1, stop)
    periodic = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] <= stop)]
    if len(periodic):
        edges = np.zeros(len(names) + 1, np.int64)
        np.add.at(edges, periodic[:, 0], 1)
        np.add.at(edges, periodic[:, 1] - scale + 1, -1)
        names = np.where(np.cumsum(edges[:-1]) > 0, NEVER, names)
    least = _least_of_next(names, scale + 1)[:len(contexts)]
    ends = names[scale: scale + len(least)]
    picked = np.flatnonzero((least != NEVER) & ((names[:len(least)] == least) | (ends == least)))
    shown = contexts[picked]
    order = np.argsort(shown, kind="stable")
    picked, shown = picked[order], shown[order]
    found = [np.zeros((0, 2), np.int64)]
    for step in range(1, len(picked)):
        apart = picked[step:] - picked[:-step]
        near = (shown[step:] == shown[:-step]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        found.append(np.stack([picked[:-step][near], apart[near]], 1))
    pairs = np.concatenate(found)
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))]
    # The 2 t words after a pair agree as well, so the next pair there belongs to the same run.
    new = np.ones(len(pairs), bool)
    new[1:] = (np.diff(pairs[:, 1]) != 0) | (np.diff(pairs[:, 0]) > 2 * scale)
    return pairs[new]


def _out_of_step(stretches: Stretches, k: int, runs: np.ndarray) -> np.ndarray:
    """Proposals (place, period) where two stretches with the same short period meet."""
    scale = 1 << k
    runs = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    one, other = runs[:-1], runs[1:]
    meet = (one[:, 2] == other[:, 2]) & (other[:, 0] <= one[:, 1]) & (other[:, 0] > one[:, 1] - one[:, 2])
    one, other = one[meet], other[meet]
    period = one[:, 2]
    # Where in the second stretch do the last words of the first one return?
    row = np.repeat(np.arange(len(one)), period)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(period) - period, period)
    last = one[row, 1] - period[row]
    again = other[row, 0] + shift
    fits = stretches.common(last, again) >= period[row]
    row, step = row[fits], (again - last)[fits]
    low = step % period[row]
    low += -(-(3 * scale - low) // period[row]) * period[row]
    most = np.minimum(6 * scale - 1, np.minimum(one[row, 1] - one[row, 0], other[row, 1] - other[row, 0]))
    count = np.maximum(0, (most - low) // period[row] + 1)
    each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row_of, low_of = np.repeat(row, count), np.repeat(low, count)
    proposed = low_of + each * period[row_of]
    return np.stack([one[row_of, 1] - proposed, proposed], 1)


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts whose word hashes follow each other.

    ``lengths`` are the texts' numbers of words, longest first. Rows are ordered by
    text, start and period.
    """
    # A number of its own after each text keeps runs within it.
    at = np.cumsum(lengths + 1)
    own = mix(np.arange(1, len(lengths) + 1, dtype=np.uint64) * ~BASE)
    words = np.insert(words, at - 1 - np.arange(len(lengths)), own)
    runs = _short_periods(words)
    stretches = Stretches(words)
    k = FIRST
    while len(long := np.flatnonzero(lengths >= 6 << k)):
        pairs = np.concatenate([_picked_pairs(stretches, k, int(at[long[-1]]), runs), _out_of_step(stretches, k, runs)])
        place, period = pairs[:, 0], pairs[:, 1]
        start = place - stretches.common(place, place + period, back=True)
        end = place + period + stretches.common(place, place + period)
        whole = end - start >= 2 * period
        runs = _smallest_periods(np.concatenate([runs, np.stack([start, end, period], 1)[whole]]))
        k += 1
    size = runs[:, 1] - runs[:, 0]
    long = size >= np.maximum(LEAST_LENGTH, 2 * runs[:, 2])
    runs, size = runs[long], size[long]
    text = np.searchsorted(at, runs[:, 0], side="right")
    found = np.stack([text, runs[:, 0] - (at - lengths - 1)[text], size, runs[:, 2]], 1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [w for w, inside in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not inside]


def find_runs(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to documents, in one map-only pass.

    ``runs`` lists [start, length, period] of every run of at least 12 words and two
    periods, by start and period, counted in words from 0; the period is the smallest
    one. ``collapsed_text`` is the text's words, joined by single blanks, without those
    that a run holds after its first period. Null and empty texts have no runs and
    collapse to "". Other columns stay, except those named like the new ones.
    """
    def make():
        def compute(texts: pa.Array) -> list:
            words, at = word_hashes(texts)
            lengths = np.diff(at)
            order = np.argsort(-lengths, kind="stable")
            sorted_words = np.concatenate([words[at[i]: at[i + 1]] for i in order] or [words])
            found = runs_of(sorted_words, lengths[order])
            of_text = dict(zip(order.tolist(), np.split(
                found[:, 1:], np.searchsorted(found[:, 0], np.arange(1, len(order)))), strict=True))
            split = (t.encode().split() for t in texts.to_pylist())
            kept = [b" ".join(collapse(w, of_text[i]) if len(of_text[i]) else w).decode() for i, w in enumerate(split)]
            return [[of_text[i].tolist() for i in range(len(order))], kept]
        return compute

    runs = T.ArrayType(T.ArrayType(T.LongType()))
    return add_columns(docs, [T.StructField("runs", runs), T.StructField("collapsed_text", T.StringType())],
                       make, text_col, keep_text)


def run_digest(found: DataFrame) -> DataFrame:
    """Per document of ``find_runs``: number of runs, the longest one, and digests of runs and collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r[1].alias("length"), (-r[0]).alias("start"), (-r[2]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.array_join(r.cast("array<string>"), ","), F.lit("\n"))), "")
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), lines.alias("lines"),
                        "collapsed_text").select(
        "doc_id", "n_runs", (-F.col("r.start")).alias("start"), F.col("r.length").alias("length"),
        (-F.col("r.period")).alias("period"),
        F.floor(1000 * F.col("r.length") / -F.col("r.period")).cast("long").alias("exponent_milli"),
        sha256(F.col("lines")).alias("runs_sha256"), sha256(F.col("collapsed_text")).alias("collapsed_sha256"))
