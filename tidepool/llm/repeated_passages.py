"""Remove passages that already stand earlier in the corpus, word for word.

A passage is repeated where 20 consecutive words also start earlier, in a document
with a smaller id or further up in the same one. All words of such windows go; the
first occurrence stays.

Comparing every window of the corpus would shuffle several times its text. So each
window is first represented by an anchor: its eight-word run with the smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share one. Only
windows whose anchor occurs again are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.batches import slices
from tidepool.llm.words import run_hashes, word_hashes
from tidepool.sources.tables import read_table

WINDOW = 20
ANCHOR = 8
# Anchors are compared by the upper 48 bits of their hashes; the others hold places within a block.
HASH_BITS = np.uint64(0xFFFFFFFFFFFF0000)
BLOCK = 1 << 15


def first_smallest(runs: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest of every ``width`` consecutive hashes, by their upper 48 bits."""
    places = np.zeros(max(0, len(runs) - width + 1), np.int64)
    for start in range(0, len(places), BLOCK):
        part = runs[start: start + BLOCK + width - 1]
        # The lower bits hold the place, so the smallest number also tells where it stands.
        least = (part & HASH_BITS) | np.arange(len(part), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        places[start: start + BLOCK] = (least & ~HASH_BITS).astype(np.int64) + start
    return places


class Windows:
    """Every window of a group of documents, in order, with its anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.at = word_hashes(texts.fill_null(""))
        row = np.repeat(np.arange(len(texts)), np.diff(self.at))
        # A window lies within one document.
        self.starts = np.flatnonzero(row[: max(0, len(row) - window + 1)] == row[window - 1:])
        self.rows = row[self.starts]
        length = min(ANCHOR, window)
        self.runs = run_hashes(self.words, length)
        self.anchors = first_smallest(self.runs, window - length + 1)[self.starts]


def apart(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give all but the first place of each key in this group of rows its doc_id as key.

    Rows come by ascending id. Returns the keys, which places follow an equal one
    (``again``) and which are known to occur more than once. So a passage that fills
    a large part of the corpus sends one row per group of documents to its task.
    """
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(keys), bool)
    again[order] = (ids[order] != ids[first]) | (at[order] != at[first])
    several = again.copy()
    several[first[again[order]]] = True
    return np.where(again, ids.astype(np.uint64), keys), again, several


def _by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents, each by ascending doc_id."""
    for batch in batches:
        for part in slices(batch, 1):
            yield part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))


def anchor_places(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(anchor, doc_id, place, several) of every anchor in ``docs`` (doc_id, text).

    ``several`` marks anchors already known to occur more than once; see ``apart``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_id(batches):
            found = Windows(part.column(1), window)
            # Anchors never move back, so equal ones are neighbours.
            new = np.diff(found.anchors, prepend=-1) != 0
            places, rows = found.anchors[new], found.rows[new]
            ids, at = part.column(0).to_numpy()[rows], places - found.at[rows]
            keys, _, several = apart(found.runs[places] & HASH_BITS, ids, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)), pa.array(several)],
                ["anchor", "doc_id", "place", "several"])

    return docs.mapInArrow(run, "anchor long, doc_id long, place int, several boolean")


def anchored_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(hash, doc_id, at, again) of windows whose anchor is one of ``places``.

    Takes (doc_id, text, places). ``again`` marks windows already known to repeat
    an earlier one; see ``apart``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_id(batches):
            found = Windows(part.column(1), window)
            places = part.column(2)
            known = np.zeros(len(found.words), bool)
            known[places.flatten().to_numpy() + np.repeat(found.at[:-1], places.value_lengths().to_numpy())] = True
            shared = known[found.anchors]
            starts, rows = found.starts[shared], found.rows[shared]
            ids, at = part.column(0).to_numpy()[rows], starts - found.at[rows]
            keys, again, _ = apart(run_hashes(found.words, window)[starts], ids, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)), pa.array(again)],
                ["hash", "doc_id", "at", "again"])

    return docs.mapInArrow(run, "hash long, doc_id long, at int, again boolean")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one blank).

    Takes doc_id and text, which should be unique per id; rows with equal ids are
    not repeats of each other. A null text has no words. Windows are judged on the
    texts as they came, not on what is left. Rows with a null id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    occurs = F.count("*").over(Window.partitionBy("anchor"))
    places = anchor_places(docs, window).withColumn("n", occurs).where("several or n > 1") \
        .groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = anchored_windows(docs.join(places, "doc_id").select("doc_id", "text", "places"), window)
    first = F.min(F.struct("doc_id", "at")).over(Window.partitionBy("hash"))
    repeats = windows.withColumn("first", first).where("again or doc_id != first.doc_id or at != first.at") \
        .groupBy("doc_id").agg(F.collect_list("at").alias("repeats"))

    def compute(starts: np.ndarray | None, text: str) -> tuple[int, int, str]:
        words = text.encode().split()
        if starts is None:
            return len(words), 0, b" ".join(words).decode()
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        kept = np.cumsum(edges)[:-1] == 0
        return len(words), int((~kept).sum()), b" ".join([w for w, k in zip(words, kept, strict=True) if k]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                made = [compute(np.unique(s.values.to_numpy(zero_copy_only=False)) if s.is_valid else None, t.as_py() or "")
                        for t, s in zip(part.column(1), part.column(2), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([m[0] for m in made], pa.int64()),
                     pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats") \
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
