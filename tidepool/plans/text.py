"""Text-cleaning jobs over the review export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import text as ops
from tidepool.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per review row with its storage-order id, spread over the cores."""
    scan = read_table(spark, data_dir, "reviews")
    return ops.spread(ops.assemble_documents(scan), scan)


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assemble_documents(read_table(spark, data_dir, "reviews"))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize(documents(spark, data_dir))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_tokens(tokenize_reviews(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.remove_stopwords(normalize_tokens(spark, data_dir))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stem_tokens(remove_stopwords(spark, data_dir))


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preprocess(documents(spark, data_dir))


def run_preprocess(spark: SparkSession, reviews: DataFrame, output_path: str) -> DataFrame:
    """Clean every review and write the processed table (Parquet, replacing a prior run).

    ``reviews`` may come from :func:`tidepool.plans.reviews.read_review_export`
    (multi-line CSV with embedded newlines) or from a table scan; document ids
    follow storage order of that scan.
    """
    processed = ops.preprocess(ops.assemble_documents(reviews))
    processed.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
