"""Sentiment: a Naive Bayes model learned from labelled snippets, and the
review analyses built on its labels.

Training is two aggregations over the labelled table: document frequency of
every term per label, and the label counts. A term's weight is its smoothed
log-likelihood ratio (positive versus negative); a document's score is the
log prior ratio plus the weights of its distinct terms. Terms are the
lower-cased raw tokens, and a word within three tokens after a negation
word (without punctuation in between) is marked ``not_<word>``.

Scoring explodes each document's distinct terms, joins the weight table
(its size is measured and it is broadcast only under a row limit) and sums
per document; partial aggregation leaves about one row per document per
task before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.arrays import let, shifted
from tidepool.functions.parsing import decimal_value, score_value
from tidepool.operators.skew import lookup_join
from tidepool.operators.text import tokens_of
from tidepool.session import stored

# Words that flip the meaning of the words right after them.
NEGATION_WORDS = ["not", "no", "never", "rarely", "hardly", "nothing", "nor", "neither",
                  "cannot", "isn't", "wasn't", "aren't", "weren't", "don't", "doesn't",
                  "didn't", "won't", "can't", "couldn't", "shouldn't", "wouldn't"]
NEGATION_SCOPE = 3
MAX_BROADCAST_TERMS = 2_000_000


def sentiment_terms(tokens: Column, scope: int = NEGATION_SCOPE) -> Column:
    """Distinct lower-cased ``tokens`` of a document with negation marks, as an array.

    The previous ``scope`` tokens of every position come from shifted copies
    of the token array zipped alongside it, so marking is linear in the
    document length.
    """
    def zipped_of(toks: Column) -> Column:
        return F.arrays_zip(toks.alias("t"), *[shifted(toks, k).alias(f"p{k}")
                                               for k in range(1, scope + 1)])

    def mark(z: Column) -> Column:
        negated, blocked = F.lit(False), F.lit(False)
        for k in range(1, scope + 1):
            prev = z[f"p{k}"]
            negated = negated | (~blocked & F.coalesce(prev.isin(NEGATION_WORDS), F.lit(False)))
            blocked = blocked | F.coalesce(prev.rlike(r"^[^\p{L}\p{N}]$"), F.lit(False))
        t = z["t"]
        return F.when(negated & t.rlike(r"[\p{L}\p{N}]"), F.concat(F.lit("not_"), t)).otherwise(t)

    return let(F.transform(tokens, lambda t: F.lower(t)),
               lambda toks: F.array_distinct(F.transform(zipped_of(toks), mark)))


@dataclass
class NaiveBayesModel:
    """Term weights (``term, w``) plus the log prior ratio."""

    weights: DataFrame
    prior: float
    positive: str = "positive"
    negative: str = "negative"


def train_sentiment(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
                    positive: str = "positive", negative: str = "negative",
                    alpha: float = 1.0) -> NaiveBayesModel:
    """Fit binarized multinomial Naive Bayes with Laplace smoothing ``alpha``."""
    docs = labelled.select(F.col(label_col).alias("label"),
                           sentiment_terms(tokens_of(F.col(text_col))).alias("terms"))
    label_counts = {r["label"]: r["n"] for r in
                    docs.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_pos, n_neg = label_counts.get(positive, 0), label_counts.get(negative, 0)
    if n_pos == 0 or n_neg == 0:
        raise ValueError("training data needs both labels")
    # One row per training term: stored so the totals, the size check and
    # scoring all read it without tokenizing the training texts again.
    counts = stored(docs.select("label", F.explode("terms").alias("term"))
              .groupBy("term")
              .agg(F.sum((F.col("label") == positive).cast("long")).alias("p"),
                   F.sum((F.col("label") == negative).cast("long")).alias("q")), "sentiment_terms")
    totals = counts.agg(F.sum("p").alias("sp"), F.sum("q").alias("sq"),
                        F.count("*").alias("v")).first()
    sp, sq, v = float(totals["sp"]), float(totals["sq"]), float(totals["v"])
    weights = counts.select(
        "term",
        (F.log((F.col("p") + alpha) / F.lit(sp + alpha * v))
         - F.log((F.col("q") + alpha) / F.lit(sq + alpha * v))).alias("w"))
    return NaiveBayesModel(weights, math.log(n_pos / n_neg), positive, negative)


def classify_sentiment(docs: DataFrame, model: NaiveBayesModel, text_col: str = "document",
                       keep: tuple[str, ...] = (), tokens_col: str | None = None) -> DataFrame:
    """``doc_id, sentiment_label`` (+ ``keep`` columns); NULL for a document with no tokens.

    With ``tokens_col`` the text is split already.
    """
    tokens = F.col(tokens_col) if tokens_col else tokens_of(F.col(text_col))
    staged = docs.select("doc_id", *keep, sentiment_terms(tokens).alias("_terms_arr"))
    exploded = staged.select("doc_id", *keep, F.explode_outer("_terms_arr").alias("term"))
    scored = (lookup_join(exploded, model.weights, "term", MAX_BROADCAST_TERMS)
              .groupBy("doc_id")
              .agg(F.count("term").alias("_terms"), F.sum("w").alias("_w"),
                   *[F.first(c).alias(c) for c in keep]))
    total = F.lit(model.prior) + F.coalesce(F.col("_w"), F.lit(0.0))
    label = (F.when(F.col("_terms") == 0, F.lit(None).cast("string"))
             .when(total > 0, F.lit(model.positive)).otherwise(F.lit(model.negative)))
    return scored.select("doc_id", label.alias("sentiment_label"), *keep)


# ---------------------------------------------------------------- analyses

def sentiment_distribution(labels: DataFrame) -> DataFrame:
    """Reviews per label, NULL label included, ordered by label (NULL first)."""
    return (labels.groupBy("sentiment_label").agg(F.count("*").alias("count"))
            .orderBy(F.col("sentiment_label").asc_nulls_first()))


def price_by_sentiment(labelled_reviews: DataFrame) -> DataFrame:
    """Mean parsed price per label (``price`` column of the labelled reviews)."""
    return (labelled_reviews.groupBy("sentiment_label")
            .agg(F.avg(decimal_value("price")).alias("avg_price"))
            .orderBy(F.col("sentiment_label").asc_nulls_first()))


def sentiment_price_correlation(labelled_reviews: DataFrame) -> DataFrame:
    """Pearson correlation of (positive = 1, negative = 0) with the parsed price.

    It is null for fewer than two reviews, and where all labels or all prices are equal.
    """
    p = decimal_value("price")
    s = F.when(F.col("sentiment_label") == "positive", 1.0).when(
        F.col("sentiment_label") == "negative", 0.0)
    usable = labelled_reviews.select(s.alias("s"), p.alias("p")).where(
        F.col("s").isNotNull() & F.col("p").isNotNull())
    corr = F.try_divide(F.covar_pop("s", "p"), F.stddev_pop("s") * F.stddev_pop("p"))
    return usable.agg(
        F.count("*").alias("n"), corr.alias("correlation"),
        F.avg(F.when(F.col("s") == 1.0, F.col("p"))).alias("mean_price_positive"),
        F.avg(F.when(F.col("s") == 0.0, F.col("p"))).alias("mean_price_negative"))


def category_sentiment(labelled_reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per catalogue category: joined reviews, share labelled positive, mean score.

    Reviews are reduced to per-title partial sums before the join to the
    catalogue, so no title is hot in it.
    """
    score = score_value("score")
    per_title = (labelled_reviews.groupBy("title")
                 .agg(F.count("*").alias("c"),
                      F.count("sentiment_label").alias("labelled"),
                      F.sum((F.col("sentiment_label") == "positive").cast("long")).alias("pos"),
                      F.sum(score).alias("s_sum"), F.count(score).alias("s_cnt")))
    catalogue = books.select("title", F.col("categories").alias("category"))
    joined = per_title.join(catalogue, "title")
    return (joined.groupBy("category")
            .agg(F.sum("c").cast("bigint").alias("num_reviews"),
                 F.try_divide(F.sum("pos").cast("double"), F.sum("labelled")).alias("positive_share"),
                 F.try_divide(F.sum("s_sum"), F.sum("s_cnt")).alias("avg_score")))
