"""Learned text jobs over reviews: sentiment, part of speech, entities, vectors.

Models are trained on the whole training tables shipped with the data
(``sentiment_train``, ``tagged_tokens``, ``gazetteer``, ``word_vectors``)
and applied to every review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sentiment as senti
from tidepool.operators import tagging as tag
from tidepool.operators.text import spread, with_storage_position
from tidepool.sources.tables import read_table


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with their storage-order ``doc_id`` and ``document`` text."""
    scan = read_table(spark, data_dir, "reviews")
    reviews = spread(with_storage_position(scan), scan)
    return reviews.withColumn("document", F.coalesce(F.col("review_text"), F.lit("")))


# ---------------------------------------------------------------- sentiment

def sentiment_model(spark: SparkSession, data_dir: str) -> senti.NaiveBayesModel:
    return senti.train_sentiment(read_table(spark, data_dir, "sentiment_train"))


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, sentiment_label, title, price, score`` for every review row."""
    return senti.classify_sentiment(review_documents(spark, data_dir),
                                    sentiment_model(spark, data_dir),
                                    keep=("title", "price", "score"))


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_reviews(spark, data_dir).select("doc_id", "sentiment_label")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return senti.sentiment_distribution(labelled_reviews(spark, data_dir))


def price_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return senti.price_by_sentiment(labelled_reviews(spark, data_dir))


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return senti.sentiment_price_correlation(labelled_reviews(spark, data_dir))


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return senti.category_sentiment(labelled_reviews(spark, data_dir),
                                    read_table(spark, data_dir, "books"))


# ---------------------------------------------------------------- tagging

def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag.tokens_with_context(review_documents(spark, data_dir))


def pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    model = tag.train_lookup_tagger(read_table(spark, data_dir, "tagged_tokens"), "pos_tag")
    return tag.tag_pos(review_tokens(spark, data_dir), model)


def token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag.token_vectors(review_tokens(spark, data_dir),
                             read_table(spark, data_dir, "word_vectors"))


def gazetteer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag.tag_entities_gazetteer(review_documents(spark, data_dir),
                                      read_table(spark, data_dir, "gazetteer"))


def entity_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag.gazetteer_chunks(review_documents(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag.frequent_entities(entity_chunks(spark, data_dir))


def learned_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    model = tag.train_lookup_tagger(read_table(spark, data_dir, "tagged_tokens"), "entity_tag")
    return tag.tag_entities_learned(review_tokens(spark, data_dir), model)


def review_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = tag.entity_chunks(learned_entities(spark, data_dir))
    return tag.entities_per_document(review_documents(spark, data_dir), chunks)


# ---------------------------------------------------------------- language

def review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every review, learned from the labelled ``documents`` table."""
    from tidepool.operators.language import detect_language, train_language_model
    labelled = read_table(spark, data_dir, "documents")
    model = train_language_model(spread(labelled, labelled))
    return detect_language(review_documents(spark, data_dir), model)


def run_review_entities(spark: SparkSession, reviews: DataFrame, tagged_tokens: DataFrame,
                        output_path: str) -> DataFrame:
    """The whole entity job: learn the tagger, tag every review, write one row per review.

    ``reviews`` may come from :func:`tidepool.plans.reviews.read_review_export`
    (multi-line CSV with embedded newlines) or a table scan; document ids
    follow its storage order. The Parquet output at ``output_path`` is
    replaced.
    """
    docs = spread(with_storage_position(reviews), reviews).withColumn(
        "document", F.coalesce(F.col("review_text"), F.lit("")))
    model = tag.train_lookup_tagger(tagged_tokens, "entity_tag")
    chunks = tag.entity_chunks(tag.tag_entities_learned(tag.tokens_with_context(docs), model))
    tag.entities_per_document(docs, chunks).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
