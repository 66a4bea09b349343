"""Review analytics over a book-review export and a book catalogue.

``reviews`` holds ten text-ish columns (see ``tidepool.sources.tables``);
scores and prices are parsed leniently with ``tidepool.functions.parsing``.
The high-rating table is the input of the three summaries, as in the
original analysis; it is usually materialised once with
:func:`tidepool.sources.catalog.save_table` and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import decimal_value, score_value, text_length
from tidepool.operators.skew import skew_split_join

REVIEW_COLUMNS = ["book_id", "title", "price", "user_id", "profile_name", "helpfulness",
                  "score", "review_time", "summary", "review_text"]

# DuckDB spelling of the lenient parsers, shared by the SQL statements below.
_SCORE_SQL = ("CASE WHEN regexp_matches(trim(split_part(score, '/', 1)), "
              "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              "THEN CAST(trim(split_part(score, '/', 1)) AS DOUBLE) END")
_PRICE_SQL = ("CASE WHEN regexp_matches(trim(price), "
              "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              "THEN CAST(trim(price) AS DOUBLE) END")


def load_reviews(reviews: DataFrame) -> DataFrame:
    """The raw columns plus ``score_value``, ``price_value`` and ``text_length``."""
    return reviews.select(*REVIEW_COLUMNS,
                          score_value("score").alias("score_value"),
                          decimal_value("price").alias("price_value"),
                          text_length("review_text").alias("text_length"))


LOAD_REVIEWS_SQL = f"""
SELECT *, {_SCORE_SQL} AS score_value, {_PRICE_SQL} AS price_value,
       CAST(length(review_text) AS INTEGER) AS text_length
FROM reviews
"""


def high_ratings(reviews: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Reviews scoring at least ``min_score`` that have a title and a text; all columns kept."""
    return (reviews.where((score_value("score") >= F.lit(min_score))
                          & F.col("title").isNotNull() & F.col("review_text").isNotNull())
            .select(*REVIEW_COLUMNS))


HIGH_RATINGS_SQL = f"""
SELECT * FROM reviews
WHERE {_SCORE_SQL} >= 4.0 AND title IS NOT NULL AND review_text IS NOT NULL
"""


def length_by_score(high: DataFrame) -> DataFrame:
    """Text length statistics per raw score string (``4.0`` and ``4/5`` kept apart)."""
    n = text_length("review_text")
    return (high.groupBy("score")
            .agg(F.count("*").alias("num_reviews"),
                 F.avg(n).alias("avg_text_len"),
                 F.min(n).alias("min_text_len"),
                 F.max(n).alias("max_text_len"))
            .orderBy("score"))


LENGTH_BY_SCORE_SQL = f"""
WITH h AS ({HIGH_RATINGS_SQL})
SELECT score, count(*) AS num_reviews, avg(length(review_text)) AS avg_text_len,
       CAST(min(length(review_text)) AS INTEGER) AS min_text_len,
       CAST(max(length(review_text)) AS INTEGER) AS max_text_len
FROM h GROUP BY score ORDER BY score
"""


def reviewer_profiles(high: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Per-reviewer counts and means; all NULL user ids form one group."""
    return (high.groupBy("user_id")
            .agg(F.count("*").alias("num_reviews"),
                 F.avg(score_value("score")).alias("avg_score"),
                 F.avg(text_length("review_text")).alias("avg_text_len"))
            .where(F.col("num_reviews") >= min_reviews))


REVIEWER_PROFILES_SQL = f"""
WITH h AS ({HIGH_RATINGS_SQL})
SELECT user_id, count(*) AS num_reviews, avg({_SCORE_SQL}) AS avg_score,
       avg(length(review_text)) AS avg_text_len
FROM h GROUP BY user_id HAVING count(*) >= 3
"""


def category_preferences(high: DataFrame, books: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Per (reviewer, category): joined review count, mean score and mean price.

    Reviews are first collapsed to one row per (reviewer, title) with partial
    sums, so the join to the catalogue carries far fewer rows; a few titles
    draw a large share of reviews, so hot titles take the salted branch of
    :func:`skew_split_join` (titles repeat across editions, so the catalogue
    is not unique on the key). Repeated catalogue titles multiply the sums,
    exactly as a row-level join would.
    """
    score = score_value("score")
    price = decimal_value("price")
    per_title = (high.groupBy("user_id", "title")
                 .agg(F.count("*").alias("c"),
                      F.sum(score).alias("s_sum"), F.count(score).alias("s_cnt"),
                      F.sum(price).alias("p_sum"), F.count(price).alias("p_cnt")))
    catalogue = books.select("title", F.col("categories").alias("category"))
    joined = skew_split_join(per_title, catalogue, "title", "inner", dim_unique=False)
    return (joined.groupBy("user_id", "category")
            .agg(F.sum("c").cast("bigint").alias("num_reviews_in_category"),
                 F.try_divide(F.sum("s_sum"), F.sum("s_cnt")).alias("avg_score_in_category"),
                 F.try_divide(F.sum("p_sum"), F.sum("p_cnt")).alias("avg_price_in_category"))
            .where(F.col("num_reviews_in_category") >= min_reviews))


CATEGORY_PREFERENCES_SQL = f"""
WITH h AS ({HIGH_RATINGS_SQL})
SELECT h.user_id, b.categories AS category, count(*) AS num_reviews_in_category,
       avg({_SCORE_SQL}) AS avg_score_in_category,
       avg({_PRICE_SQL}) AS avg_price_in_category
FROM h JOIN books b ON b.title = h.title
GROUP BY h.user_id, b.categories HAVING count(*) >= 2
"""
