"""Review-analytics jobs over ``reviews`` and ``books``."""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import catalog
from tidepool.operators import reviews as ops
from tidepool.plans.text import documents
from tidepool.session import build_session, fresh_work_path
from tidepool.sources.catalog import register_views, save_table
from tidepool.sources.delimited import read_multiline_csv
from tidepool.sources.tables import SCHEMAS, read_table

# Header names of the raw exports, mapped to our column names.
EXPORT_COLUMNS = {
    "Id": "book_id", "Title": "title", "Price": "price", "User_id": "user_id",
    "profileName": "profile_name", "review/helpfulness": "helpfulness",
    "review/score": "score", "review/time": "review_time", "review/summary": "summary",
    "review/text": "review_text",
}


BOOK_COLUMNS = {
    "Title": "title", "description": "description", "authors": "authors", "publisher": "publisher",
    "publishedDate": "published_date", "categories": "categories", "ratingsCount": "ratings_count",
}


def _read_export(spark: SparkSession, path: str, names: dict[str, str], table: str) -> DataFrame:
    """A multi-line CSV export (header, quoted newlines, doubled quotes) with the table's columns.

    Header names are matched whatever their case; a missing column is null, a value of
    another type too.
    """
    raw = read_multiline_csv(spark, path)
    found = {names.get(c, c).lower(): c for c in raw.columns}
    found |= {new: c for old, new in names.items() for c in raw.columns if c.lower() == old.lower()}
    column = lambda f: F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None).cast("string")
    return raw.select(*[column(f).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    return _read_export(spark, path, EXPORT_COLUMNS, "reviews")


def read_book_export(spark: SparkSession, path: str) -> DataFrame:
    return _read_export(spark, path, BOOK_COLUMNS, "books")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.load_reviews(read_table(spark, data_dir, "reviews"))


def high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_ratings(read_table(spark, data_dir, "reviews"))


def length_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.length_by_score(high_ratings(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reviewer_profiles(high_ratings(spark, data_dir))


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_preferences(high_ratings(spark, data_dir),
                                    read_table(spark, data_dir, "books"))


def run_review_tables(spark: SparkSession, reviews: DataFrame, books: DataFrame,
                      table_prefix: str = "", min_score: float = 4.0,
                      location: str | None = None) -> dict[str, DataFrame]:
    """The whole review job: typed reviews, high ratings and the three summaries.

    ``high_ratings`` and ``reviewer_profiles`` replace earlier tables of the
    same name (under ``location`` when given); the summaries read the stored
    high-rating table, so the filter runs once. Category preferences are also
    registered as a view for later SQL.
    """
    def where(name: str) -> str | None:
        return f"{location.rstrip('/')}/{name}" if location else None

    typed = save_table(ops.load_reviews(reviews), f"{table_prefix}reviews_typed",
                       where("reviews_typed"))
    high = save_table(ops.high_ratings(reviews, min_score), f"{table_prefix}high_ratings",
                      where("high_ratings"))
    profiles = save_table(ops.reviewer_profiles(high), f"{table_prefix}reviewer_profiles",
                          where("reviewer_profiles"))
    prefs = ops.category_preferences(high, books)
    register_views(spark, **{f"{table_prefix}category_preferences": prefs})
    return {"reviews_typed": typed, "high_ratings": high, "reviewer_profiles": profiles,
            "length_by_score": ops.length_by_score(high), "category_preferences": prefs}


RESULTS = ("high_ratings", "length_by_score", "reviewer_profiles", "category_preferences")


def run_review_analysis(spark: SparkSession, reviews: DataFrame, books: DataFrame, location: str,
                        min_score: float = 4.0, min_reviews: int = 3, min_category_reviews: int = 2) -> DataFrame:
    """The whole review job: ``result, n``, the rows of each of the four stored results.

    The tables are Parquet folders under ``location``, named as in ``RESULTS``. Each run
    replaces all four. The last three are computed from the stored high ratings; they are
    written only after those, so a stopped run is mended by running it again.
    """
    def replaced(name: str, df: DataFrame) -> DataFrame:
        path = f"{location.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    high = replaced("high_ratings", ops.high_ratings(reviews, min_score))
    tables = [high, replaced("length_by_score", ops.length_by_score(high)),
              replaced("reviewer_profiles", ops.reviewer_profiles(high, min_reviews)),
              replaced("category_preferences", ops.category_preferences(high, books, min_category_reviews))]
    counts = [t.agg(F.lit(name).alias("result"), F.count("*").alias("n")) for name, t in zip(RESULTS, tables, strict=True)]
    return reduce(DataFrame.unionByName, counts)


def review_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_review_analysis(spark, read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "books"),
                               fresh_work_path(spark, "review_analysis"))


def catalog_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_mentions(documents(spark, data_dir), read_table(spark, data_dir, "books"))


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_keywords(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "books"))


def main(argv: list[str] | None = None) -> None:
    """``python -m tidepool.plans.reviews --reviews REVIEWS.csv --books BOOKS.csv --out FOLDER``."""
    parser = argparse.ArgumentParser(description="High ratings and their summaries from raw review and book exports.")
    parser.add_argument("--reviews", required=True, help="review export: CSV with a header, fields may span lines")
    parser.add_argument("--books", required=True, help="book export of the same form")
    parser.add_argument("--out", required=True, help="folder of the result tables; those of an earlier run are replaced")
    parser.add_argument("--min-score", type=float, default=4.0)
    parser.add_argument("--min-reviews", type=int, default=3, help="high ratings of a reviewer with a profile")
    parser.add_argument("--min-category-reviews", type=int, default=2)
    args = parser.parse_args(argv)
    spark = build_session("tidepool-reviews")
    run_review_analysis(spark, read_review_export(spark, args.reviews), read_book_export(spark, args.books), args.out,
                        args.min_score, args.min_reviews, args.min_category_reviews).show()


if __name__ == "__main__":
    main()
