"""Language of documents by prediction by partial matching.

Each language has a context tree over bytes: after up to three preceding bytes
it gives every next byte a probability from frozen counts, and where a byte was
never seen after a context, an escape probability leads to the next shorter
context. The negative logarithms add up to the exact code length of a text under
each language; the shortest code wins.

Each language's tree is laid out as one table, a row of code lengths per context, so a
text is scored by array look-ups without a loop over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.batches import add_columns, slices
from tidepool.sources.tables import read_table

UNDETERMINED = "und"
# Bytes scored at a time, so that one very long text needs no more memory.
CHUNK = 1 << 20
# Every run of bytes that belong to no letter is read as one blank.
BLANK = 32
LETTERS = np.full(256, BLANK, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def letters_of(text: str) -> np.ndarray:
    """Lower-case letter bytes with one blank between words, before and after them."""
    kept = LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    return kept[np.concatenate([[True], (kept[1:] != BLANK) | (kept[:-1] != BLANK)])]


class ContextTrees:
    """Code lengths (bits) of a next byte after a context, for every language.

    A language's table has a row for each context of one, two or three bytes that it has
    shown. Where it has not seen three bytes in a row, the last two answer, or the last one.
    """

    def __init__(self, counts: dict[str, dict[int, int]]):
        self.languages = sorted(counts)
        grams = {name: (np.array(list(c), np.int64), np.array(list(c.values()), float))
                 for name, c in counts.items()}
        seen = np.unique(np.concatenate([[BLANK]] + [g >> s & 255 for g, _ in grams.values()
                                                     for s in (0, 8, 16, 24)]))
        # Symbol 0 stands for all bytes that no language has shown.
        self.symbols = np.zeros(256, np.int32)
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        size = self.size = len(seen) + 1
        at = {name: [self.symbols[g >> s & 255].astype(np.int64) for s in (24, 16, 8, 0)]
              for name, (g, _) in grams.items()}
        known = np.unique(np.concatenate([(a * size + b) * size + c for a, b, c, _ in at.values()]
                                         or [np.zeros(0, np.int64)]))
        # All contexts that some language has shown; those of two symbols come first.
        self.contexts = np.tile(np.arange(size * size, dtype=np.int32), size)
        self.contexts[known] = size * size + np.arange(len(known))
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        for name in self.languages:
            (a, b, c, d), n = at[name], grams[name][1]

            def rows(context: np.ndarray, lower: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
                shown, place = np.unique(context, return_inverse=True)
                counted = np.bincount(place * size + d, n, len(shown) * size).reshape(-1, size)
                return shown, self._blend(counted, lower(shown))

            none = self._blend(np.bincount(d, n, size)[None], np.full((1, size), 8.0))
            ones = self._blend(np.bincount(c * size + d, n, size**2).reshape(size, size), none)
            pairs, after_two = rows(b * size + c, lambda shown: ones[shown % size])
            triples, after_three = rows((a * size + b) * size + c,
                                        lambda shown: after_two[np.searchsorted(pairs, shown % size**2)])
            row = np.empty(size * size + len(known), np.int32)
            row[:size * size] = np.tile(np.arange(size), size)
            row[pairs] = size + np.arange(len(pairs))
            row[size * size:] = row[known % size**2]
            row[size * size + np.searchsorted(known, triples)] = size + len(pairs) + np.arange(len(triples))
            self.tables.append((row * size, np.concatenate([ones, after_two, after_three]).astype(np.float32).ravel()))

    @staticmethod
    def _blend(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Bits of each next symbol; unseen ones cost the escape and the shorter context's bits."""
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            seen = np.log2((total + kinds) / counts)
            escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
        return np.where(counts > 0, seen, escape + lower)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the text."""
        symbols = self.symbols[np.concatenate([[BLANK] * 2, letters_of(text)])]
        bits, size = np.zeros(len(self.languages)), self.size
        for start in range(0, len(symbols) - 3, CHUNK):
            s = symbols[start: start + CHUNK + 3]
            context = self.contexts[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            for k, (row, table) in enumerate(self.tables):
                bits[k] += table[row[context] + s[3:]].sum(dtype=np.float64)
        return bits

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts of four letter bytes in a row per ``lang``: (lang, gram, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    letters = letters_of(text or "").astype(np.uint32)
                    full = np.concatenate([np.full(2, BLANK, np.uint32), letters])
                    texts.setdefault(lang, []).append(
                        full[:-3] << 24 | full[1:-2] << 16 | full[2:-1] << 8 | full[3:])
                for lang, grams in texts.items():
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                         pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, docs_per_language: int = 2_000) -> ContextTrees:
    """Learn the context trees from documents with a non-null ``lang``.

    About ``docs_per_language`` documents of each language are read, picked by a
    hash of doc_id over the whole table; that bounds the counts that reach the
    Spark driver. Every language found is learned, however rare.
    """
    known = docs.where("lang is not null")
    shares = known.groupBy("lang").count().select(
        F.col("lang").alias("known_lang"), (F.lit(docs_per_language) / F.col("count")).alias("share"))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    # One row per language goes to all tasks, so that no text is shuffled by its language.
    picked = known.join(F.broadcast(shares), (F.col("lang") == F.col("known_lang")) & (spot < F.col("share")))
    counts: dict[str, dict[int, int]] = {}
    for row in count_grams(picked).toLocalIterator():
        counts.setdefault(row.lang, {})[row.gram] = row.n
    return ContextTrees(counts)


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text",
                     keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, one map-only pass.

    Null texts and texts without a letter get ``und`` and 0. Equal code lengths
    go to the first language in the alphabet. Other columns stay, except those
    named like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        predict = shared.value.predict

        def compute(texts: pa.Array) -> list:
            made = [predict(t) for t in texts.to_pylist()]
            return [[m[0] for m in made], [m[1] for m in made]]
        return compute

    return add_columns(docs, [T.StructField("lang_pred", T.StringType()),
                              T.StructField("score", T.DoubleType())], make, text_col, keep_text)


def held_out_from_learning() -> Column:
    """A third of the doc_ids, kept apart to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trees = fit_languages(docs.where(~held_out_from_learning()))
    return predict_language(docs.drop("lang"), trees, keep_text=False) \
        .select("doc_id", held_out_from_learning().alias("held_out"), "lang_pred", "score")
