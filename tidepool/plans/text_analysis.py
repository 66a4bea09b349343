"""The whole text job: ``python -m tidepool.plans.text_analysis --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sentiment as senti
from tidepool.operators import tagging as tag
from tidepool.operators import text
from tidepool.plans.reviews import read_review_export
from tidepool.session import build_session, fresh_work_path, stored
from tidepool.sources.tables import read_table

COLUMNS = ["doc_id", "tokens", "stems", "tags", "sentiment_label", "entities", "entity_types"]


def annotate_reviews(reviews: DataFrame, sentiment_train: DataFrame, tagged_tokens: DataFrame) -> DataFrame:
    """One row per review: its tokens, stems, part-of-speech tags, sentiment, names and price.

    ``reviews`` must be a direct file scan, since document ids follow its storage order.
    Tokens meet the learned tables where their document lies; what is shuffled is one
    array per document.
    """
    docs = stored(text.spread(text.with_storage_position(reviews), reviews).select(
        "doc_id", "price", F.coalesce("review_text", F.lit("")).alias("document")), "review_documents")
    # Stored before it is joined: the optimizer would carry the long stemming expression through every join.
    words = stored(text.preprocess(docs).select("doc_id", "tokens", "stems"), "review_words")
    tokens = tag.tokens_with_context(words, tokens_col="tokens")
    tags = tag.tag_pos(tokens, tag.train_lookup_tagger(tagged_tokens, "pos_tag")).groupBy("doc_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "tag"))), lambda t: t["tag"]).alias("tags"))
    chunks = tag.entity_chunks(tag.tag_entities_learned(tokens, tag.train_lookup_tagger(tagged_tokens, "entity_tag"), names_only=True))
    labels = senti.classify_sentiment(words, senti.train_sentiment(sentiment_train), tokens_col="tokens")
    return (words.join(tags, "doc_id", "left").join(labels, "doc_id").join(docs.select("doc_id", "price"), "doc_id")
            .join(tag.entities_per_document(docs, chunks), "doc_id")
            .withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))).select(*COLUMNS, "price"))


def run_text_analysis(spark: SparkSession, reviews: DataFrame, sentiment_train: DataFrame, tagged_tokens: DataFrame,
                      location: str) -> DataFrame:
    """Store the annotated reviews and the summaries drawn from them; return the reviews.

    Parquet folders under ``location``, replaced by each run: ``annotated_reviews`` and, from
    its rows, ``sentiment_distribution``, ``price_by_sentiment`` and ``frequent_entities``.
    """
    def replaced(name: str, df: DataFrame) -> DataFrame:
        path = f"{location.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    annotated = replaced("annotated_reviews", annotate_reviews(reviews, sentiment_train, tagged_tokens))
    replaced("sentiment_distribution", senti.sentiment_distribution(annotated))
    replaced("price_by_sentiment", senti.price_by_sentiment(annotated))
    names = annotated.select("doc_id", F.explode(F.arrays_zip(
        F.col("entities").alias("entity"), F.col("entity_types").alias("type"))).alias("e")).select("doc_id", "e.*")
    replaced("frequent_entities", tag.frequent_entities(names))
    return annotated.select(COLUMNS)


def text_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in ("reviews", "sentiment_train", "tagged_tokens")]
    return run_text_analysis(spark, *tables, fresh_work_path(spark, "text_analysis"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Annotate reviews with stems, tags, sentiment and names.")
    parser.add_argument("--reviews", required=True, help="review export: CSV with a header, fields may span lines")
    parser.add_argument("--sentiment", required=True, help="Parquet folder of labelled snippets")
    parser.add_argument("--tagged", required=True, help="Parquet folder of hand-tagged tokens")
    parser.add_argument("--out", required=True, help="folder of the result tables; those of an earlier run are replaced")
    args = parser.parse_args(argv)
    spark = build_session("tidepool-text-analysis")
    run_text_analysis(spark, read_review_export(spark, args.reviews), spark.read.parquet(args.sentiment),
                      spark.read.parquet(args.tagged), args.out)


if __name__ == "__main__":
    main()
