"""Quality score of documents: an additive model over binned text measures.

Each text is measured once (shares of letters, symbols, repeated lines and the
like). Every measure is cut into bins at its quantiles. The model is a sum of
lookup tables: one per measure, and one per pair of measures that still explains
something together. Tables are learned by boosting shallow trees in turn, one
measure after the other, so no measure hides another. A score is the logistic of
a few table entries added up, which a person can read and check.
"""

from __future__ import annotations

from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.batches import add_columns, utf8
from tidepool.sources.tables import read_table

MEASURES = ["log_bytes", "word_length", "upper", "digit", "symbol", "stop", "newline",
            "letter_to_symbol", "symbol_run", "symbol_alone", "upper_run", "stop_to_blank",
            "capital_start", "repeated_lines", "repeated_words"]
# Byte classes: lower-case letters (and all bytes of non-ASCII letters), capitals,
# digits, blanks, line ends, sentence punctuation, other symbols.
LOWER, UPPER, DIGIT, BLANK, LINE, STOP, SYMBOL, CONTROL = range(8)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[:32] = CONTROL
    kinds[128:] = LOWER
    for text, kind in ((b"abcdefghijklmnopqrstuvwxyz", LOWER), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                       (b"0123456789", DIGIT), (b" \t", BLANK), (b"\n\r", LINE), (b".,;:?'\"", STOP)):
        kinds[list(text)] = kind
    return kinds


KINDS = _byte_classes()


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; an empty text gives zeros."""
    data, at = utf8(texts)
    out = np.zeros((len(texts), len(MEASURES)))
    for row, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        if a == b:
            continue
        kinds = KINDS[data[a:b]]
        n, single = b - a, np.bincount(kinds, minlength=8)
        pairs = np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64).reshape(8, 8)
        letters = single[LOWER] + single[UPPER]
        into_word = pairs[[BLANK, LINE]][:, [LOWER, UPPER]].sum() + (kinds[0] <= UPPER)
        text = bytes(data[a:b])
        lines, words = text.split(b"\n"), text.split()
        out[row] = (
            np.log1p(n), letters / (into_word + 1), single[UPPER] / (letters + 1),
            single[DIGIT] / n, single[SYMBOL] / n, single[STOP] / n, single[LINE] / n,
            pairs[[LOWER, UPPER, STOP], SYMBOL].sum() / (into_word + 1),
            pairs[SYMBOL, SYMBOL] / n, pairs[BLANK, SYMBOL] / (into_word + 1),
            pairs[UPPER, UPPER] / (letters + 1), pairs[STOP, BLANK] / (single[STOP] + 1),
            pairs[[BLANK, LINE], UPPER].sum() / (into_word + 1), 1 - len(set(lines)) / len(lines),
            sum(map(eq, words, words[1:])) / (len(words) + 1))
    return out


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of bins with gradient and curvature sums."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g.sum() ** 2 / (h.sum() + ridge)
    return (0.0, 0) if not len(gain) else (float(gain.max()), int(gain.argmax()) + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Value per bin of a tree of the given depth on one measure."""
    gain, cut = _best_cut(g, h, ridge) if depth and len(g) > 1 else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), -g.sum() / (h.sum() + ridge))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, ridge),
                           _tree(g[cut:], h[cut:], depth - 1, ridge)])


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """Value per cell of a tree that cuts the first measure once, then the second in each half."""
    _, cut = max(((sum(_best_cut(g[s].sum(0), h[s].sum(0), ridge)[0] for s in (slice(0, c), slice(c, None)))
                   + _pick(g.sum(1), h.sum(1), c, ridge)), c) for c in range(1, len(g)))
    return np.concatenate([np.tile(_tree(g[s].sum(0), h[s].sum(0), 1, ridge), (n, 1))
                           for s, n in ((slice(0, cut), cut), (slice(cut, None), len(g) - cut))])


def _pick(g: np.ndarray, h: np.ndarray, cut: int, ridge: float) -> float:
    """Gain of one given cut."""
    return float(g[:cut].sum() ** 2 / (h[:cut].sum() + ridge) + g[cut:].sum() ** 2 / (h[cut:].sum() + ridge)
                 - g.sum() ** 2 / (h.sum() + ridge))


class AdditiveModel:
    """Lookup tables per measure and per pair of measures, added up to a log-odds."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 80,
                 rate: float = 0.2, ridge: float = 5.0):
        self.bins, self.pair_bins, self.n_pairs = bins, pair_bins, pairs
        self.rounds, self.rate, self.ridge = rounds, rate, ridge

    def _codes(self, x: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(cuts)]

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from measures and 0/1 labels; without rows every score is 0.5."""
        width = x.shape[1]
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        quantiles = lambda n: [np.unique(np.quantile(x[:, j], np.arange(1, n) / n)) if len(x)
                               else np.zeros(0) for j in range(width)]
        self.cuts, self.pair_cuts = quantiles(self.bins), quantiles(self.pair_bins)
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pair_tables: dict[tuple[int, int], np.ndarray] = {}
        if not len(x):
            return self
        codes, coarse = self._codes(x, self.cuts), self._codes(x, self.pair_cuts)
        odds = np.full(len(y), self.base)

        def slopes():
            p = 1 / (1 + np.exp(-odds))
            return p - y, p * (1 - p)

        for _ in range(self.rounds):
            for j, table in enumerate(self.tables):
                g, h = (np.bincount(codes[j], v, len(table)) for v in slopes())
                step = self.rate * _tree(g, h, 2, self.ridge)
                table += step
                odds += step[codes[j]]

        def cells(i, j):
            shape = len(self.pair_cuts[i]) + 1, len(self.pair_cuts[j]) + 1
            at = coarse[i] * shape[1] + coarse[j]
            return at, [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes()]

        usable = [(i, j) for i, j in combinations(range(width), 2)
                  if len(self.pair_cuts[i]) and len(self.pair_cuts[j])]
        def worth(pair):
            _, (g, h) = cells(*pair)
            return float((g**2 / (h + self.ridge)).sum())
        for pair in sorted(usable, key=worth, reverse=True)[: self.n_pairs]:
            self.pair_tables[pair] = np.zeros([len(self.pair_cuts[j]) + 1 for j in pair])
        for _ in range(self.rounds // 2):
            for pair, table in self.pair_tables.items():
                at, (g, h) = cells(*pair)
                step = self.rate * _pair_tree(g, h, self.ridge)
                table += step
                odds += step.ravel()[at]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1: table entries added up, then the logistic."""
        codes, coarse = self._codes(x, self.cuts), self._codes(x, self.pair_cuts)
        odds = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            odds += table[codes[j]]
        for (i, j), table in self.pair_tables.items():
            odds += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-odds))


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``measures`` (array of double), one map-only pass."""
    field = T.StructField("measures", T.ArrayType(T.DoubleType()))
    return add_columns(docs, [field], lambda: lambda texts: [list(measures(texts))], text_col, False)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **settings) -> AdditiveModel:
    """Learn from ``docs`` (doc_id, text) joined with ``labels`` (doc_id, quality).

    At most about ``max_rows`` labelled documents are used, picked by a hash of
    doc_id over the whole table, so the measures that reach the Spark driver are
    a few MB. Rows with a null label are left out; repeated ones count once.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = measure_documents(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")) \
        .select("measures", "quality").toPandas()
    x = np.array(rows["measures"].tolist()).reshape(-1, len(MEASURES))
    return AdditiveModel(**settings).fit(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text",
                  threshold: float = 0.7, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to documents.

    Null and empty texts are scored as empty. Other columns stay, except those
    named like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(texts):
            score = shared.value.score(measures(texts))
            return [score, (score >= threshold).astype(np.int32)]
        return compute

    return add_columns(docs, [T.StructField("score", T.DoubleType()),
                              T.StructField("predicted", T.IntegerType())], make, text_col, keep_text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(docs, labels)
    return score_quality(docs, model, keep_text=False) \
        .select("doc_id", held_out.alias("held_out"), "score", "predicted")
