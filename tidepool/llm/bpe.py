"""Byte-pair encoding of documents to token ids, and decoding back to text.

The vocabulary comes from a tokenizer file (JSON) whose model is a BPE with an
end-of-word mark: texts are brought to NFC, lower-cased, split into words and
mapped to byte symbols; inside a word the adjacent pair with the lowest merge
rank is joined, leftmost first, until no pair has a rank.

The next merge is found with a segment tree over the ranks of adjacent pairs:
its root holds the lowest rank together with its position, and a merge changes
at most three leaves, so a word of n symbols takes O(n log n) steps however
long it is. Words repeat, so each worker keeps the ids of the words it has seen
in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidepool.llm.batches import add_columns
from tidepool.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Words kept per worker: when the younger of two tables holds this many, it
# replaces the older one, so words that keep coming back stay known.
WORDS_KEPT = 500_000
NO_PAIR = 1 << 60
# Below this character all versions of Unicode agree.
SETTLED = "\u0250"


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class PairRanks:
    """Segment tree over adjacent pair ranks; the root is the next merge.

    A leaf holds ``rank << 32 | position``, so the minimum is the lowest rank
    and, among equal ranks, the leftmost position.
    """

    def __init__(self, leaves: list[int]):
        self.size = size = 1 << max(0, len(leaves) - 1).bit_length()
        self.tree = tree = [NO_PAIR] * size + leaves + [NO_PAIR] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b

    def put(self, position: int, value: int) -> None:
        tree, i = self.tree, self.size + position
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                return
            tree[i] = value


class BytePairCodec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, spec: str):
        made = json.loads(spec)
        model = made["model"]
        self.library = Tokenizer.from_str(spec)
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank << 32, self.vocab[a + b])
                       for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in made["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.words_in = regex.compile(pattern, regex.V0).findall
        self.specials_in = regex.compile(
            "(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None
        self.byte_symbols = _byte_symbols()
        names = {i: s for s, i in (self.vocab | self.special).items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.seen: dict[str, bytes] = {}
        self.seen_before: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Join pairs of one word's symbols by rank until none is left."""
        merges, n = self.merges, len(symbols)
        if n < 2:
            return symbols
        none = (NO_PAIR, 0)
        ranks = PairRanks([merges.get((symbols[i], symbols[i + 1]), none)[0] | i
                           for i in range(n - 1)])
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        tree = ranks.tree
        while tree[1] < NO_PAIR:
            i = tree[1] & 0xFFFFFFFF
            j = after[i]
            symbols[i] = merges[symbols[i], symbols[j]][1]
            symbols[j] = -1
            after[i] = k = after[j]
            if j < n - 1:
                ranks.put(j, NO_PAIR)
            if k < n:
                before[k] = i
                ranks.put(i, merges.get((symbols[i], symbols[k]), none)[0] | i)
            else:
                ranks.put(i, NO_PAIR)
            if (h := before[i]) >= 0:
                ranks.put(h, merges.get((symbols[h], symbols[i]), none)[0] | h)
        return [s for s in symbols if s >= 0]

    def _words(self, text: str) -> list[str]:
        """The text's words in byte symbols."""
        if text.isascii() or max(text) < SETTLED:
            return ["".join([self.byte_symbols[b] for b in word.encode()])
                    for word in self.words_in(unicodedata.normalize("NFC", text).lower())]
        # Which characters are letters changes from one Unicode version to the next, so
        # the library that the file was made for decides.
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str(text))]

    def _plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        ids: list[int] = []
        for word in self._words(text):
            symbols = list(word)
            symbols[-1] += self.end
            ids += self.merge([self.vocab[s] for s in symbols])
        return ids

    def _piece(self, piece: str) -> bytes:
        """Packed ids of a piece between blanks; special tokens count as such."""
        if self.specials_in is None or not self.specials_in.search(piece):
            return array("I", self._plain(piece)).tobytes()
        ids: list[int] = []
        for k, part in enumerate(self.specials_in.split(piece)):
            ids += [self.special[part]] if k % 2 else self._plain(part)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers.

        A blank ends a word and takes part in no composition, so the ids of a
        text are those of its pieces between blanks, one after the other.
        """
        seen, out = self.seen, []
        for piece in text.replace("\n", " ").split(" "):
            ids = seen.get(piece)
            if ids is None:
                ids = self.seen_before.get(piece)
                if ids is None:
                    ids = self._piece(piece)
                if len(piece) <= 64:
                    if len(seen) >= WORDS_KEPT:
                        self.seen_before, self.seen = seen, {}
                        seen = self.seen
                    seen[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by blanks (the file names no decoder)."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


def load_spec(spark: SparkSession, tokenizer_file: str | None = None):
    """The tokenizer file's content, sent to every executor (a few MB)."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_codecs: dict[int, BytePairCodec] = {}


def _codec(spec) -> BytePairCodec:
    """This worker's codec for a broadcast file; it outlives a task."""
    key = hash(spec.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(spec.value)
    return _codecs[key]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None,
                     text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit ids).

    A null or empty text has no ids. All other columns stay; one that is named
    like a new column is replaced. One map-only pass, whole texts of any length.
    """
    spec = load_spec(docs.sparkSession, tokenizer_file)

    def make():
        codec = _codec(spec)

        def compute(texts: pa.Array) -> list:
            ids = [codec.encode(t.as_py()) for t in texts]
            return [[len(x) // 4 for x in ids], ids]
        return compute

    return add_columns(docs, [T.StructField("n_tokens", T.LongType()),
                              T.StructField("token_ids", T.BinaryType())],
                       make, text_col, keep_text)


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``decoded_text`` to a table with ``token_ids``; null ids give ""."""
    spec = load_spec(encoded.sparkSession, tokenizer_file)

    def make():
        codec = _codec(spec)
        return lambda ids: [[codec.decode(x.as_py()) for x in ids]]

    return add_columns(encoded, [T.StructField("decoded_text", T.StringType())],
                       make, "token_ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, keep_text=False))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
