"""Benchmark passages inside documents: an exact containment join on word windows.

Every benchmark item is cut into windows of 13 consecutive words. A document that
holds a window holds all its words, so it is enough to look for one of them: the
one that is rarest in the documents. Only places where that word stands, and where
the whole window fits into the document, are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import ensure_checkpoint_dir
from tidepool.sources.tables import read_table

WINDOW = 13
# Windows that are sent to the executors at a time, a few hundred bytes each.
# More of them are joined block by block.
BLOCK_WINDOWS = 250_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters a-z, digits and non-ASCII characters; A-Z lower-cased. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: (window_words, item_ids). Shorter items are one window."""
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("w")) \
        .where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return items.select("item_id", "w", F.explode(starts).alias("at")) \
        .select("item_id", F.slice("w", F.col("at"), window).alias("window_words")) \
        .groupBy("window_words").agg(F.collect_set("item_id").alias("item_ids"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each window's rarest word in ``docs`` (words) and its place in the window.

    Words are counted over all documents. A window with a word that no document
    has is left out: it occurs nowhere.
    """
    placed = windows.select("*", F.posexplode("window_words").alias("place", "word"))
    known = placed.select("word").distinct()
    if windows.count() <= BLOCK_WINDOWS:
        known = F.broadcast(known)
    counts = docs.select(F.explode("words").alias("word")).join(known, "word").groupBy("word").count()
    return placed.join(counts, "word").groupBy("window_words", "item_ids").agg(
        F.min(F.struct("count", "place", "word")).alias("rarest"), F.count("*").alias("found")) \
        .where(F.col("found") == F.size("window_words")) \
        .select("window_words", "item_ids", "rarest.place", "rarest.word")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       text_col: str = "text") -> DataFrame:
    """Which words of each document lie inside a benchmark window.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text),
    n_words, n_hit (words inside any window), item_ids (items found, sorted as
    text) and contaminated (n_hit is at least a twentieth of the words). Rows that
    share a doc_id are judged by their own text. Benchmark rows without an id or
    without words are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    keys = [F.col("doc_id"), F.xxhash64(text).alias("text_key")]
    cut = docs.select(*keys, words_of(text).alias("words"))
    anchors = rarest_words(cut, item_windows(benchmark, window)).checkpoint()
    blocks = -(-anchors.count() // BLOCK_WINDOWS)
    block = F.pmod(F.xxhash64("window_words"), F.lit(max(1, blocks)))
    hits = reduce(DataFrame.unionByName, [
        _occurrences(cut, anchors.where(block == i)) for i in range(max(1, blocks))])
    found = hits.select("doc_id", "text_key", "item_ids",
                        F.explode(F.sequence("first", "last")).alias("place")) \
        .groupBy("doc_id", "text_key", "place").agg(F.collect_set("item_ids").alias("item_ids")) \
        .groupBy("doc_id", "text_key").agg(
            F.count("*").alias("n_hit"), F.array_distinct(F.flatten(F.flatten(F.collect_set("item_ids"))))
            .alias("item_ids"))
    sizes = docs.select(*keys, F.size(words_of(text)).cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_key") == F.col("f.text_key"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.array_sort(F.transform(F.coalesce("item_ids", F.array().cast("array<bigint>")),
                                     lambda i: i.cast("string")))
    return sizes.join(found.alias("f"), same, "left").select(
        "d.doc_id", "d.text_key", "n_words", n_hit.alias("n_hit"), items.alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _occurrences(cut: DataFrame, anchors: DataFrame) -> DataFrame:
    """Places (first and last word) where a window stands in a document, word for word."""
    start = F.col("at") - F.col("place")
    return cut.select("*", F.posexplode("words").alias("at", "word")) \
        .join(F.broadcast(anchors), "word") \
        .where((start >= 0) & (start + F.size("window_words") <= F.size("words"))) \
        .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window_words")) == F.col("window_words")) \
        .select("doc_id", "text_key", start.alias("first"),
                (start + F.size("window_words") - 1).alias("last"), "item_ids")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    made = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return made.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                       "contaminated")
