"""Token-id files for training, compressed with a grammar and readable at any place.

Documents are encoded with the tokenizers library, closed with an end id and
written in ascending doc_id order. A file is a Parquet table of blocks. Each
block holds the ids of consecutive documents as a Re-Pair grammar: frequent pairs
of neighbouring ids are replaced by a new symbol, again and again, and the rules
are stored with the block together with the number of ids that each symbol
expands to. With these lengths a reader finds any range of ids without expanding
what lies before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.batches import slices
from tidepool.llm.bpe import WORDS_KEPT, _byte_symbols, load_spec
from tidepool.session import fresh_work_path
from tidepool.sources.tables import read_table

END_ID = 2
# A block is closed at the end of the document that takes it past this many ids.
BLOCK_IDS = 1 << 19
BLOCK = T.StructType([
    T.StructField("shard", T.IntegerType()), T.StructField("start_in_shard", T.LongType()),
    T.StructField("n_ids", T.LongType()), T.StructField("doc_ids", T.BinaryType()),
    T.StructField("doc_lengths", T.BinaryType()), T.StructField("n_plain", T.IntegerType()),
    T.StructField("rules", T.BinaryType()), T.StructField("expands_to", T.BinaryType()),
    T.StructField("sequence", T.BinaryType())])
SLOT_BITS = 18


class Grammar:
    """Rules over symbols: those below ``n_plain`` are ids, the others pairs of earlier symbols."""

    def __init__(self, n_plain: int, rules: np.ndarray, expands_to: np.ndarray, sequence: np.ndarray):
        self.n_plain, self.rules, self.expands_to, self.sequence = n_plain, rules, expands_to, sequence

    @classmethod
    def build(cls, ids: np.ndarray, min_uses: int = 8) -> Grammar:
        """Replace pairs until none occurs ``min_uses`` times.

        Every turn replaces many frequent pairs at once. A pair's count can only change
        where a symbol was replaced, so later turns only look at those places and at
        pairs that had to wait.
        """
        sequence = ids.astype(np.int32)
        n_plain = top = int(sequence.max(initial=-1)) + 1
        rules, lengths = [np.zeros((0, 2), np.int32)], np.ones(n_plain, np.int32)
        open_, turn = np.arange(len(sequence) - 1), -1
        pair_at, name = np.zeros((2, 1 << SLOT_BITS), np.int32)
        while len(open_) >= min_uses:
            # A slot stands for the pair that was written to it last. Others that share it
            # wait for the next turn, which deals the pairs to slots anew.
            turn += 2
            one, other = (np.int32(factor * turn & 0x7FFFFFFF) for factor in (0x9E3779B1, 0x85EBCA6B))
            left, right = sequence[open_], sequence[open_ + 1]
            bits = min(SLOT_BITS, len(open_).bit_length() + 1)
            slot = ((left * one + right * other).view(np.uint32) >> np.uint32(32 - bits)).astype(np.intp)
            often = np.flatnonzero((np.bincount(slot) >= min_uses)[slot])
            hits, slot, left, right = open_[often], slot[often], left[often], right[often]
            if not len(hits):
                break
            pair_at[slot] = hits
            shown = pair_at[slot]
            counted = (left == sequence[shown]) & (right == sequence[shown + 1])
            others = ~counted
            if (same := left == right).any():
                counted &= cls._apart(hits, same)
            count = np.bincount(slot[counted], minlength=1 << bits)
            # Where frequent pairs overlap, the more frequent one goes first.
            rank = np.where(counted & (count[slot] >= min_uses), count[slot] << bits | slot, 0)
            follows = np.diff(hits) == 1
            first = rank > 0
            first[1:] &= ~follows | (rank[1:] > rank[:-1])
            first[:-1] &= ~follows | (rank[:-1] > rank[1:])
            uses = np.bincount(slot[first], minlength=1 << bits)
            first &= (uses >= min_uses)[slot]
            chosen, waiting = hits[first], hits[~first & (others | (count[slot] >= min_uses))]
            used = np.flatnonzero(uses >= min_uses)
            name[used] = top + np.arange(len(used))
            found = np.stack([sequence[pair_at[used]], sequence[pair_at[used] + 1]], 1)
            rules.append(found)
            lengths = np.concatenate([lengths, lengths[found[:, 0]] + lengths[found[:, 1]]])
            sequence[chosen] = name[slot[first]]
            top += len(used)
            kept = np.ones(len(sequence), bool)
            kept[chosen + 1] = False
            sequence = sequence[kept]
            # Where the replaced and the waiting places are now.
            chosen_at = chosen - np.arange(len(chosen))
            waiting = waiting[kept[waiting]]
            waiting_at = waiting - np.searchsorted(chosen, waiting)
            touched = np.zeros(len(sequence) + 1, bool)
            touched[chosen_at] = touched[chosen_at - 1] = touched[waiting_at] = True
            open_ = np.flatnonzero(touched[:max(0, len(sequence) - 1)])
        return cls(n_plain, np.concatenate(rules), lengths[n_plain:], sequence)

    @staticmethod
    def _apart(places: np.ndarray, same: np.ndarray) -> np.ndarray:
        """All places but every other one within a row of the same symbol, where pairs overlap."""
        order = np.arange(len(places))
        starts = np.ones(len(places), bool)
        starts[1:] = (np.diff(places) > 1) | ~same[1:] | ~same[:-1]
        since = order - np.maximum.accumulate(np.where(starts, order, 0))
        return since % 2 == 0

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while len(rest := np.flatnonzero(symbols >= self.n_plain)):
            out = np.repeat(symbols, 1 + (symbols >= self.n_plain))
            pairs = self.rules[symbols[rest] - self.n_plain]
            at = rest + np.arange(len(rest))
            out[at], out[at + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def read(self, start: int = 0, n: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``start + n`` of the block, expanding only the symbols that hold them."""
        if n is None and start == 0:
            return self._expand(self.sequence)
        lengths = np.concatenate([np.ones(self.n_plain, np.int32), self.expands_to])
        ends = np.cumsum(lengths[self.sequence], dtype=np.int64)
        stop = int(ends[-1]) if n is None else start + n
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        skipped = start - (int(ends[a - 1]) if a else 0)
        return self._expand(self.sequence[a:b])[skipped: skipped + stop - start]


# Characters of the longest piece that the table of pieces keeps.
LONGEST_KEPT = 64
# Marks that form a piece of their own after a word.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Latin letters whose lower case is one letter each.
LATIN_WORD = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0132-\u024F]+").fullmatch


class LibraryEncoder(dict):
    """Packed 32-bit ids of pieces of text, from the tokenizers library.

    No token reaches across a blank, so a text's ids are those of its pieces. A piece
    that is a plain word, or one with marks after it, goes straight to the library's
    model, in the form that the library's own preparation would give it; all other
    pieces take the whole way. Pieces that were seen before are looked up.
    """

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.byte_symbols = dict(enumerate(_byte_symbols()))
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self) > WORDS_KEPT:
            self.before = dict(self)
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            word = piece.rstrip(MARKS)
            if not (word.isascii() and word.isalpha() or LATIN_WORD(word)):
                ids = self._whole(piece)
            elif (low := word.lower()) == piece:
                ids = self._word(piece)
            else:
                ids = self[low] + self[piece[len(word):]] if len(word) < len(piece) else self[low]
        # Long pieces are rare in texts with blanks and would fill the table in those without.
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.byte_symbols)
        return array("I", [token.id for token in self.library.model.tokenize(word)]).tobytes()

    def _whole(self, piece: str) -> bytes:
        return array("I", self.library.encode(piece, add_special_tokens=False).ids).tobytes()


_encoders: dict[int, LibraryEncoder] = {}


def _encoder(spec) -> LibraryEncoder:
    """This worker's encoder for a broadcast tokenizer file; it outlives a task."""
    key = hash(spec.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = LibraryEncoder(spec.value)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                      end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write the blocks to ``path``.

    A null text counts as empty and leaves only the end id; rows with a null id
    are left out; rows that share an id follow each other. Shards and blocks are
    numbered in ascending doc_id order.
    """
    spec = load_spec(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(spec), TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        owners: list[int] = []

        def block() -> pa.RecordBatch:
            nonlocal start, held, owners
            ids = np.frombuffer(b"".join(held), "<u4")
            g = Grammar.build(ids)
            row = [shard, start, len(ids), np.array(owners, "<i8").tobytes(),
                   np.array([len(x) // 4 for x in held], "<i4").tobytes(), g.n_plain,
                   g.rules.tobytes(), g.expands_to.tobytes(), g.sequence.tobytes()]
            start, held, owners = start + len(ids), [], []
            kinds = {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.BinaryType: pa.binary()}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kinds[type(f.dataType)]) for v, f in zip(row, BLOCK, strict=True)], BLOCK.names)

        size = 0
        for batch in batches:
            for part in slices(batch, 1):
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    held.append(ids + end)
                    owners.append(doc_id)
                    size += len(ids) // 4 + 1
                    if size >= block_ids:
                        yield block()
                        size = 0
        if held:
            yield block()

    docs.select("doc_id", "text").where("doc_id is not null") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(run, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids before it in all files), token_ids (packed)."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per shard, so the running total and its broadcast stay small.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")
    bases = totals.select("shard", before.alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(row["n_plain"], np.frombuffer(row["rules"], np.int32).reshape(-1, 2),
                                  np.frombuffer(row["expands_to"], np.int32),
                                  np.frombuffer(row["sequence"], np.int32))
                ids = grammar.read().astype("<u4").tobytes()
                stops = np.cumsum(np.frombuffer(row["doc_lengths"], "<i4"), dtype=np.int64)
                starts = np.concatenate([[0], stops[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                     pa.array(starts + row["base"] + row["start_in_shard"]),
                     pa.array([ids[4 * a: 4 * b] for a, b in zip(starts, stops, strict=True)], pa.binary())],
                    ["doc_id", "start", "token_ids"])

    return blocks.join(F.broadcast(bases), "shard") \
        .mapInArrow(run, "doc_id long, start long, token_ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what is read back: place, length and checksum."""
    path = fresh_work_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
