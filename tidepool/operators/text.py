"""Text cleaning over review documents: ids, tokens, normalisation, stop words, stems.

Every stage is a column expression over a document's token array, so the
whole cleaning pipeline is map-only: no shuffle, no Python worker. The long
``(doc_id, pos, ...)`` forms come from ``posexplode`` of those arrays, which
keeps each token's original position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidepool.functions.porter import porter_stem, stem_array

# A token is a run of Unicode letters and digits, joined to further runs by
# single apostrophes or hyphens, or any single character that is neither
# white space (Unicode white space, hence the (?U) flag) nor a letter or digit.
# The repeats are possessive: others take stack for every part of a long chain.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+|[^\s\p{L}\p{N}]"


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


# ---------------------------------------------------------------- documents

def with_storage_position(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add the 0-based position of each row in storage order (files by name,
    rows in file order) as ``id_col``.

    Uses the scan's hidden file name and row index; only a tiny per-file row
    count table is aggregated (one row per file) and broadcast, so the
    numbering is exact, needs no sort of the data and no single task.
    Scans without a row index (text formats) must not split files, as
    multi-line CSV never does; a row's index within its file is then its
    increasing id minus the file's first id.
    """
    meta_fields = df.select("_metadata").schema[0].dataType.fieldNames()
    if "row_index" in meta_fields:
        tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    else:
        with_id = df.select("*", F.col("_metadata.file_path").alias("_file"),
                            F.monotonically_increasing_id().alias("_mono"))
        firsts = with_id.groupBy("_file").agg(F.min("_mono").alias("_first"))
        tagged = (with_id.join(F.broadcast(firsts), "_file")
                  .withColumn("_row", F.col("_mono") - F.col("_first"))
                  .drop("_mono", "_first"))
    per_file = tagged.groupBy("_file").agg(F.count("*").alias("_n"))
    # The running sum is over the file listing (one row per file), not the data.
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_file")
            .withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row"))
                        .cast("bigint"))
            .drop("_file", "_row", "_offset"))


def spread(df: DataFrame, scan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Hash-partition ``df`` by ``key`` when ``scan`` (its source) has fewer partitions than cores.

    A table written as one file with one row group scans as a single task,
    which would then carry all of the per-document text work. Large inputs
    already scan as many partitions and are left as they are, so no shuffle
    is added where it buys nothing. Counting the scan's partitions only
    lists files; it runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def assemble_documents(reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
    """``doc_id, document``: one document per review row, NULL text as ''.

    ``reviews`` must be a direct file scan (document ids are storage positions).
    """
    return (with_storage_position(reviews)
            .select("doc_id", F.coalesce(F.col(text_col), F.lit("")).alias("document")))


# ---------------------------------------------------------------- token arrays

def tokens_of(document: Column) -> Column:
    """Ordered word and punctuation tokens of a document."""
    return F.regexp_extract_all(document, F.lit(TOKEN_PATTERN), 0)


def normalize(token: Column) -> Column:
    """Letters only, lower-cased (full Unicode); may be empty."""
    return F.lower(F.regexp_replace(token, r"[^\p{L}]", ""))


def is_stop_word(word: Column, stop_words: Sequence[str]) -> Column:
    """Case-insensitive membership in ``stop_words`` (a hash-set lookup)."""
    return F.lower(word).isin([w.lower() for w in stop_words])


def cleaned_arrays(document: Column, stop_words: Sequence[str] | None = None,
                   tokens: Column | None = None) -> dict[str, Column]:
    """The token arrays of a document as expressions, in pipeline order; from its ``tokens`` if they are there.

    ``normalized`` and ``clean`` are arrays of ``(pos, w)`` structs, so each
    word keeps its original token position.
    """
    words = default_stop_words() if stop_words is None else list(stop_words)
    tokens = tokens_of(document) if tokens is None else tokens
    indexed = F.transform(tokens, lambda t, i: F.struct(i.alias("pos"), normalize(t).alias("w")))
    normalized = F.filter(indexed, lambda s: F.length(s["w"]) > 0)
    clean = F.filter(normalized, lambda s: ~is_stop_word(s["w"], words))
    return {"tokens": tokens, "normalized": normalized, "clean": clean}


# ---------------------------------------------------------------- long forms

def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id, pos, token`` for every token; empty documents give no rows."""
    return docs.select("doc_id", F.posexplode(tokens_of(F.col("document"))).alias("pos", "token"))


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """``doc_id, pos, normalized``; tokens left empty are dropped, positions kept."""
    return (tokens.select("doc_id", "pos", normalize(F.col("token")).alias("normalized"))
            .where(F.length("normalized") > 0))


def remove_stopwords(normalized: DataFrame, stop_words: Sequence[str] | None = None,
                     col: str = "normalized") -> DataFrame:
    """``doc_id, pos, clean_token`` without stop words (case-insensitive)."""
    words = default_stop_words() if stop_words is None else list(stop_words)
    return (normalized.where(~is_stop_word(F.col(col), words))
            .select("doc_id", "pos", F.col(col).alias("clean_token")))


def stem_tokens(clean: DataFrame, col: str = "clean_token") -> DataFrame:
    """``doc_id, pos, stem``: the Porter stem of each clean token."""
    return clean.select("doc_id", "pos", porter_stem(f"`{col}`").alias("stem"))


def preprocess(docs: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """One row per document with ``tokens, normalized, clean_tokens, stems`` arrays.

    Map-only: every array is computed from the document in the same task.
    """
    # A column of its own, so that the arrays drawn from it do not split the text again.
    tokenized = docs.select("doc_id", "document", tokens_of(F.col("document")).alias("tokens"))
    arrays = cleaned_arrays(F.col("document"), stop_words, F.col("tokens"))
    staged = tokenized.select("doc_id", "document", "tokens",
                         arrays["normalized"].alias("_norm"),
                         arrays["clean"].alias("_clean"))
    words = staged.select(
        "doc_id", "document", "tokens",
        F.transform("_norm", lambda s: s["w"]).alias("normalized"),
        F.transform("_clean", lambda s: s["w"]).alias("clean_tokens"))
    return words.select("*", stem_array("clean_tokens").alias("stems"))
