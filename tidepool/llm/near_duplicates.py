"""Groups of near-duplicate documents by MinHash and a multi-index Hamming join.

A document is the set of its shingles, of four words unless set otherwise. Its signature has 32 MinHash
values, of which two documents share about as large a part as of their shingles.
Signatures are cut into eight chunks of four values. If two signatures differ in
at most 15 values, some chunk differs in at most one, so both documents share one
of the keys made from a chunk with one value left out. That finds every pair
within the distance; at 80 % common shingles a pair lies beyond it once in ten
thousand. Pairs are then confirmed on the full sets of shingles.

Documents with equal sets are joined first and count as one. Under each key the
others are compared with one central document, not all with each other; only
documents that this leaves outside the central one's group are compared with the
rest, and of those only pairs that can still be similar, given how many shingles
each has to itself. So a large group of copies costs little more than its size.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.batches import add_columns, slices
from tidepool.llm.components import components, stored
from tidepool.llm.words import mix, run_hashes, word_hashes
from tidepool.sources.tables import read_table

SHINGLE = 4
VALUES, CHUNK = 32, 4
DISTANCE = 2 * (VALUES // CHUNK) - 1
FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
# Ids that are sent to all executors to pick the texts to compare (8 bytes each).
SENT_IDS = 2_000_000
# Shingles that a task keeps of the documents it compared last (8 bytes each).
SETS_KEPT = 4_000_000


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, at = word_hashes(texts, lower=True)
    runs = run_hashes(words, shingle)
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= shingle:
            sets.append(np.unique(runs[a: b - shingle + 1]))
        else:
            sets.append(run_hashes(words[a:b], int(b - a)) + np.uint64(b - a) if b > a else words[:0])
    return sets


def sign_documents(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, set_1, set_2, signature) of each document.

    ``set_1`` and ``set_2`` are equal for equal sets of shingles.
    """
    def make():
        def compute(texts: pa.Array) -> list:
            sets = shingle_sets(texts, shingle)
            signatures = np.zeros((len(sets), VALUES), np.int32)
            for row, s in enumerate(sets):
                if len(s):
                    signatures[row] = reduce(np.minimum, (
                        (s[i: i + 4096, None] * FACTORS >> np.uint64(33)).min(0)
                        for i in range(0, len(s), 4096))).astype(np.int32)
            sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                    for f in (lambda s: s, mix)]
            return [[len(s) for s in sets], *sums, list(signatures)]
        return compute

    long = T.LongType()
    return add_columns(docs.select("doc_id", "text").where("doc_id is not null"), [
        T.StructField("n_shingles", long), T.StructField("set_1", long), T.StructField("set_2", long),
        T.StructField("signature", T.ArrayType(T.IntegerType()))], make, keep_text=False)


def _keys(signature: Column) -> Column:
    """One key for each chunk and each value left out of it."""
    return F.array(*[
        F.xxhash64(F.lit(start + out), *[signature[start + i] for i in range(CHUNK) if i != out])
        for start in range(0, VALUES, CHUNK) for out in range(CHUNK)])


def _first_match(one: str, other: str) -> Column:
    """Whether two documents are close enough, and ``one.slot`` is the first of the keys they share.

    A pair shares up to all 32 keys; this picks it under one of them.
    """
    x, y, slot = F.col(f"{one}.signature"), F.col(f"{other}.signature"), F.col(f"{one}.slot")
    differing = [reduce(Column.__add__, [(x[start + i] != y[start + i]).cast("int") for i in range(CHUNK)])
                 for start in range(0, VALUES, CHUNK)]
    chunk = F.coalesce(*[F.when(n <= 1, F.lit(c)) for c, n in enumerate(differing)])
    # Equal chunks share a key for every value left out, others only for the one that differs.
    return (F.floor(slot / CHUNK) == chunk) & ((slot % CHUNK == 0) | (x[slot] != y[slot])) \
        & (reduce(Column.__add__, differing) <= DISTANCE)


def within_distance(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) that can be similar by signature distance and by size."""
    x, y = F.col("x.signature"), F.col("y.signature")
    distance = F.size(F.filter(F.zip_with(x, y, lambda a, b: a != b), lambda differs: differs))
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return pairs.join(signatures.alias("x"), F.col("a") == F.col("x.doc_id")) \
        .join(signatures.alias("y"), F.col("b") == F.col("y.doc_id")) \
        .where((100 * F.least(n, m) >= 80 * F.greatest(n, m)) & (distance <= DISTANCE)).select("a", "b")


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text) of the given documents, one row each."""
    ids = stored(ids.distinct(), "compared")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def own_shingles(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, own): how many shingles of each document no other one of ``docs`` has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), shingle)
                owners = np.repeat(part.column(0).to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "shingle"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingle long") \
        .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")) \
        .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))


def shingle_profiles(texts: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, profile): how many shingles of each document fall to each of 64 parts."""
    def make():
        return lambda texts: [[np.bincount((s & np.uint64(63)).astype(np.int64), minlength=64)
                               for s in shingle_sets(texts, shingle)]]

    field = T.StructField("profile", T.ArrayType(T.IntegerType()))
    return add_columns(texts.select("doc_id", "text"), [field], make, keep_text=False)


def _overlapping(one: str, other: str) -> Column:
    """Whether common shingles can reach 80 %, as each part holds no more of them than either has."""
    common = F.aggregate(F.zip_with(f"{one}.profile", f"{other}.profile", lambda a, b: F.least(a, b)),
                         F.lit(0), lambda total, n: total + n)
    return 180 * common >= 80 * (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles"))


def _possible(one: str, other: str) -> Column:
    """Whether common shingles can reach 80 % when neither has the other's own ones."""
    n, own, m, others = (F.col(c) for c in (f"{one}.n_shingles", f"{one}.own", f"{other}.n_shingles", f"{other}.own"))
    return 100 * F.least(n - own, m - others) >= 80 * F.greatest(n + others, m + own)


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """The pairs (a, b) whose common shingles are at least ``percent`` of all their shingles."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b") \
        .select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()
        room = SETS_KEPT

        def shingles(doc_id: int, text: pa.StringScalar) -> np.ndarray:
            nonlocal room
            if doc_id in recent:
                recent.move_to_end(doc_id)
                return recent[doc_id]
            made = shingle_sets(pa.array([text.as_py()], pa.string()), shingle)[0]
            room -= len(made)
            while room < 0 and recent:
                room += len(recent.popitem(last=False)[1])
            recent[doc_id] = made
            return made

        for batch in batches:
            linked = []
            for a, b, text_a, text_b in zip(*batch.columns, strict=True):
                one, other = shingles(a.as_py(), text_a), shingles(b.as_py(), text_b)
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _open_entries(entries: DataFrame, links: DataFrame) -> DataFrame:
    """(key, slot, doc_id, component) under the keys whose documents are in several groups."""
    grouped = entries.select("key", "slot", "doc_id").join(
        components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("key", "slot", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    several = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    return grouped.join(several, "key")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Group documents that share 80 % of their shingles of ``shingle`` words, directly or through others.

    Takes (doc_id, text); rows with a null id are left out, and rows that share an
    id should share their text. Returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (true for that document). A document
    without words is linked with nothing.
    """
    signed = stored(sign_documents(docs, shingle), "signed")
    same_set = ["set_1", "set_2", "n_shingles"]
    distinct = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("doc_id"), F.min_by("signature", "doc_id").alias("signature")), "distinct_sets")

    keyed = distinct.select("doc_id", F.posexplode(_keys(F.col("signature"))).alias("slot", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(keyed.join(shared, "key"), "shared_keys")
    # The original of many edited copies shares more keys than any copy does.
    weight = entries.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centers = stored(entries.join(weight, "doc_id").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
        .select("key", (-F.col("top.id")).alias("center")), "centers")

    signatures = distinct.select("doc_id", "n_shingles", "signature")
    pairs = entries.join(centers, "key").where("doc_id != center") \
        .select(F.least("doc_id", "center").alias("a"), F.greatest("doc_id", "center").alias("b")).distinct()
    links = stored(confirm(stored(within_distance(pairs, signatures), "pairs"), docs, shingle=shingle), "confirmed")

    # Keys whose documents are not all in one group yet: those outside the center's
    # group are compared with every document of another group.
    rest = stored(_open_entries(entries, links).join(centers, "key")
                  .join(signatures, "doc_id"), "open_keys")
    texts = _texts_of(rest.select("doc_id"), docs)
    own = own_shingles(texts, shingle)
    # What a document has to itself cannot be more than a fifth of a similar pair.
    rest = stored(rest.join(own, "doc_id", "left").fillna(0, ["own"])
                  .where("100 * (n_shingles - own) >= 80 * n_shingles or doc_id = center")
                  .join(shingle_profiles(texts, shingle), "doc_id"), "open_keys")
    # Pairs with a center are settled; of two documents outside its group the smaller id looks for the other.
    center_group = rest.where("doc_id = center").select("key", F.col("component").alias("main"))
    rest = rest.join(center_group, "key").where("doc_id != center").withColumn("outside", F.expr("component != main"))
    x, y = rest.where("outside").alias("x"), rest.alias("y")
    more = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                  & (~F.col("y.outside") | (F.col("x.doc_id") < F.col("y.doc_id")))
                  & _possible("x", "y") & _first_match("x", "y") & _overlapping("x", "y")) \
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    links = links.unionByName(confirm(stored(more, "pairs"), docs, shingle=shingle))

    groups = distinct.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select(*same_set, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
