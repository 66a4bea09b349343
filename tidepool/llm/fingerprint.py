"""Fingerprints of documents that can be updated paragraph by paragraph.

A fingerprint is the sum of one wide vector per paragraph, each number kept
modulo a power of two. So it does not depend on the order of paragraphs, and a
paragraph is inserted or deleted by adding or subtracting its vector. The vector
has two parts: four 64-bit numbers from a cryptographic hash of the paragraph,
which decide equality, and 128 32-bit numbers that count the paragraph's
eight-byte runs under random signs, from which the likeness of two documents is
estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.neighbors import ranges_with_next
from tidepool.sources.tables import read_table

RUN = 8
LANES = 128
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bytes whose runs are counted at a time.
CHUNK = 1 << 20


def _sketch(text: bytes) -> np.ndarray:
    """Signed counts of the runs of eight bytes that lie within one paragraph."""
    counts = np.zeros(2 * LANES + 1, np.int64)
    for start in range(0, len(text) - RUN + 1, CHUNK):
        part = np.frombuffer(text[start: start + CHUNK + RUN - 1], np.uint8)
        runs = np.ndarray(len(part) - RUN + 1, "<u8", part, 0, (1,)) * MIX
        runs ^= runs >> np.uint64(29)
        lanes = (runs * MIX >> np.uint64(56)).astype(np.int64)
        ends = np.flatnonzero(part == 10)
        across = (ends[:, None] - np.arange(RUN)).ravel()
        lanes[across[(across >= 0) & (across < len(lanes))]] = 2 * LANES
        counts += np.bincount(lanes, minlength=2 * LANES + 1)
    return (counts[0:-1:2] - counts[1::2]).astype("<u4")


def fingerprint(text: str) -> bytes:
    """The text's fingerprint, 544 bytes. Paragraphs end at line ends; blank ones count too."""
    data = text.encode()
    exact = [0, 0, 0, 0]
    for paragraph in data.split(b"\n"):
        hashed = blake2b(paragraph, digest_size=32).digest()
        for i in range(4):
            exact[i] += int.from_bytes(hashed[8 * i: 8 * i + 8], "little")
    return np.array([x % 2**64 for x in exact], "<u8").tobytes() + _sketch(data).tobytes()


def combine(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """Fingerprint of the paragraphs of both, or with sign -1 of ``one`` without those of ``other``."""
    parts = []
    for kind, where in (("<u8", slice(0, 32)), ("<u4", slice(32, None))):
        a, b = np.frombuffer(one[where], kind), np.frombuffer(other[where], kind)
        parts.append((a + b if sign > 0 else a - b).tobytes())
    return b"".join(parts)


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common text, 0 to 1; 1 for equal fingerprints."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x[32:], "<i4").astype(float) for x in (one, other))
    both = float(a @ a + b @ b)
    return min(1.0, max(0.0, 2 * float(a @ b) / both)) if both else 0.0


def fingerprint_edits(docs: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprint each document before and after an edit of its end.

    Takes (doc_id, text); a null text counts as empty. Rows with a null id are left out,
    and rows that share an id follow each other in no set order. The edit replaces the last
    1/``share`` of the characters by as many from the start of the next document
    in id order (or all of it, if it is shorter); the last document is followed by
    the first. Returns doc_id, n_chars, edited_text, the fingerprints of the text,
    the edited text, and the likeness of the text to the edit and to the next document.
    """
    dealt = ranges_with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
        before, made, size = None, [], 0
        for batch in batches:
            columns = (batch.column(batch.schema.get_field_index(c)) for c in
                       ("doc_id", "text", "range_no", "follows"))
            for doc_id, text, range_no, follows in zip(*columns, strict=True):
                text, follows, range_no = text.as_py(), follows.as_py(), range_no.as_py()
                own = fingerprint(text)
                if before and before[3] == range_no:
                    last_id, last, last_own, _ = before
                    cut = len(last) // share
                    edited = last[: len(last) - cut] + text[:cut]
                    print_ = fingerprint(edited)
                    made.append((last_id, len(last), edited, last_own, print_,
                                 likeness(last_own, print_), likeness(last_own, own)))
                    size += len(edited)
                before = None if follows else (doc_id.as_py(), text, own, range_no)
                if size > CHUNK:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names)
                    made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names)

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited_text string, fingerprint binary, "
                                 "edited_fingerprint binary, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, as hexadecimal text."""
    made = fingerprint_edits(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n_chars",
                       F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                       F.lower(F.hex("fingerprint")).alias("fingerprint"),
                       F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
                       "near_edited", "near_next")
