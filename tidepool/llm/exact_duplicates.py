"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Texts are equal when they are the same after each run of white space is read as one
blank. The corpus is first reduced to blocks of document ids and digests. Every block
sends its fingerprints (the first bits of the digests), sorted and Golomb-coded, to
the owners of their ranges. An owner sees each value once per block, however many
copies a text has there, and answers with one bit per value: does another block have
it too? Only documents with such a value, or with one that repeats within their own
block, are suspects. Their texts are then grouped byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import stored
from tidepool.operators.skew import skew_split_join
from tidepool.sources.tables import read_table

# Documents in a block (40 bytes each), and fingerprints that one owner compares at a time.
BLOCK_ROWS = 1 << 17
OWNER_ROWS = 1 << 20
# Bits of a fingerprint beyond those that number the documents: one in 2 ** 10 is a false suspect.
SPARE_BITS = 10
# Ids that are sent to all executors to pick the texts of suspects (8 bytes each).
SENT_IDS = 2_000_000
DIGEST = 32


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending numbers by their gaps: width of the remainders, unary quotients, remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1]) // len(values)).bit_length()
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    quotients = np.zeros(stops[-1] + 1, np.uint8)
    quotients[stops] = 1
    remainders = (gaps[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    return width, np.packbits(quotients).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` numbers that were encoded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * width).reshape(n, width)
    low = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
    high = (np.diff(stops, prepend=-1) - 1).astype(np.uint64)
    return np.cumsum((high << np.uint64(width)) + low, dtype=np.uint64)


class Ranges:
    """Fingerprints of digests, and which owner compares them."""

    def __init__(self, documents: int, least_owners: int):
        self.bits = min(63, max(1, documents).bit_length() + SPARE_BITS)
        owners = max(least_owners, -(-documents // OWNER_ROWS))
        self.width = np.uint64(-(-(1 << self.bits) // owners))

    def fingerprints(self, digests: bytes) -> np.ndarray:
        first = np.frombuffer(digests, ">u8").reshape(-1, DIGEST // 8)[:, 0].astype(np.uint64)
        return first >> np.uint64(64 - self.bits)


def normalised(text: Column) -> Column:
    """The text with one blank for each run of blanks, tabs and line ends; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_ids, digests): ids and SHA-256 digests of up to ``BLOCK_ROWS`` documents a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, digests, rows = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([b"".join(ids)]), pa.array([b"".join(digests)])],
                ["block", "doc_ids", "digests"])

        for batch in batches:
            ids.append(batch.column(0).to_numpy().astype("<i8").tobytes())
            digests += batch.column(1).to_pylist()
            rows += len(batch)
            if rows >= BLOCK_ROWS:
                yield block()
                number, ids, digests, rows = number + 1, [], [], 0
        if rows:
            yield block()

    digest = F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256))
    return docs.select("doc_id", digest.alias("digest")).mapInArrow(run, "block long, doc_ids binary, digests binary")


def send_fingerprints(blocks: DataFrame, ranges: Ranges) -> DataFrame:
    """(owner, block, n, width, quotients, remainders): each block's values, one row per owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, digests in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                values = np.unique(ranges.fingerprints(digests))
                owners, starts = np.unique(values // ranges.width, return_index=True)
                parts = [golomb_encode(part - owner * ranges.width)
                         for owner, part in zip(owners, np.split(values, starts[1:]), strict=True)]
                sizes = np.diff(starts, append=len(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners.astype(np.int64)), pa.array([block] * len(owners), pa.int64()),
                     pa.array(sizes.astype(np.int32)), pa.array([p[0] for p in parts], pa.int32()),
                     pa.array([p[1] for p in parts], pa.binary()), pa.array([p[2] for p in parts], pa.binary())],
                    ["owner", "block", "n", "width", "quotients", "remainders"])

    return blocks.select("block", "digests").mapInArrow(
        run, "owner long, block long, n int, width int, quotients binary, remainders binary")


def answer(sent: pa.Table) -> pa.Table:
    """One owner's answers (block, owner, shared): a bit for each value that another block has as well."""
    columns = [sent.column(c).to_pylist() for c in ("n", "width", "quotients", "remainders")]
    lists = [golomb_decode(*row) for row in zip(*columns, strict=True)]
    _, places, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(counts[places] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"block": sent.column("block"), "owner": sent.column("owner"),
                     "shared": pa.array([np.packbits(bits).tobytes() for bits in shared], pa.binary())})


def mark_suspects(blocks: DataFrame, answers: DataFrame, ranges: Ranges) -> DataFrame:
    """(doc_id, text_sha256, suspect) of every document of the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, digests, answered in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                values, places, counts = np.unique(ranges.fingerprints(digests), return_inverse=True,
                                                   return_counts=True)
                sizes = np.unique(values // ranges.width, return_counts=True)[1]
                by_owner = sorted(answered, key=lambda a: a["owner"])
                shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=n)
                                         for a, n in zip(by_owner, sizes, strict=True)]).astype(bool)
                text = digests.hex()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, "<i8")),
                     pa.array([text[i: i + 2 * DIGEST] for i in range(0, len(text), 2 * DIGEST)]),
                     pa.array((shared | (counts > 1))[places])], ["doc_id", "text_sha256", "suspect"])

    answered = answers.groupBy("block").agg(F.collect_list(F.struct("owner", "shared")).alias("answers"))
    return blocks.join(answered, "block").select("doc_ids", "digests", "answers") \
        .mapInArrow(run, "doc_id long, text_sha256 string, suspect boolean")


def equal_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the suspects' texts, grouped by their bytes.

    Copies are counted within each task first, so a group of any size sends its text
    once per task.
    """
    ids = stored(suspects.select("doc_id").distinct(), "suspects")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi").groupBy(normalised(F.col("text")).alias("text")) \
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")) \
        .select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id with an equal text, ``group_size`` the number of
    rows with that text and ``text_sha256`` the digest of the normalised text. Takes
    (doc_id, text); other columns are ignored. A null text counts as empty. Rows with a
    null id are left out. Rows that repeat an id count one by one, and all rows of the
    id that stays are ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    blocks = stored(digest_blocks(docs), "digest_blocks")
    documents = blocks.agg(F.sum(F.octet_length("doc_ids") / 8)).first()[0]
    ranges = Ranges(int(documents or 0), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    answers = send_fingerprints(blocks, ranges).groupBy("owner").applyInArrow(
        answer, "block long, owner long, shared binary")
    marked = stored(mark_suspects(blocks, answers, ranges), "suspects")
    suspects = marked.where("suspect").select("doc_id", "text_sha256")
    groups = stored(equal_texts(docs, suspects), "equal_texts")
    copies = skew_split_join(suspects, groups, "text_sha256")
    alone = marked.where("not suspect").select(
        "text_sha256", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return copies.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text of the corpus."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
