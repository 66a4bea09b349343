"""Prepare a corpus for training: from raw documents to token ids.

Stages, each reading what the one before it wrote:

1. language: documents without a recognisable language go;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents that hold benchmark passages go;
4. secrets: passwords, keys and random-looking tokens are masked in the text;
5. tokens: every text that is left is encoded to token ids.

Run it with ``python corpus_pipeline.py <folder of tables> <output folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import encode_documents
from tidepool.llm.components import stored
from tidepool.llm.contamination import find_contamination
from tidepool.llm.language import UNDETERMINED, fit_languages, predict_language
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.secrets import find_secrets, mask_secrets
from tidepool.sources.tables import read_table

# Words in a row by which near duplicates are compared.
SHINGLE = 5


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` of the others stays as it is."""
    trees = fit_languages(docs)
    if not trees.languages:
        # Without any labelled document, only texts without a letter are known to have no language.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict_language(docs, trees).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id, and all rows without an id."""
    kept = near_duplicates(docs, SHINGLE).where("kept").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return one_each.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated") \
        .select("doc_id", "text_key").alias("f")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_key"))
    return docs.alias("d").join(found, same, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays and ``n_chars`` follows its text."""
    masked = mask_secrets(find_secrets(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, lang, source, n_tokens, token_ids."""
    return encode_documents(docs, keep_text=False).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs


if __name__ == "__main__":
    from tidepool.session import build_session

    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
