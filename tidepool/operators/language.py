"""Language identification: multinomial Naive Bayes over lower-cased words.

Trained with Spark aggregations on any table of texts with a language label
(the ``documents`` table carries one). The model is a wide table ``word ->
log P(word | language)`` for every language; scoring explodes each text's
words, joins the model (broadcast when its measured size allows, otherwise
the skew-aware shuffle join, since common words are hot keys) and sums the
log-probabilities per document. Words never seen in training count with
the smoothing probability of each language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.skew import skew_split_join
from tidepool.session import ensure_checkpoint_dir
from tidepool.operators.text import tokens_of

# Numbers (words times languages, 8 bytes each) up to which the model is broadcast.
MAX_BROADCAST_NUMBERS = 20_000_000


def words_of(document: Column) -> Column:
    """Lower-cased tokens that contain at least one letter."""
    return F.filter(F.transform(tokens_of(document), lambda t: F.lower(t)),
                    lambda t: t.rlike(r"\p{L}"))


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: DataFrame          # word, lp (array aligned with languages)
    unknown: list[float]          # log-probability of an unseen word, per language
    prior: list[float]            # log prior, per language
    vocabulary: int


def train_language_model(labelled: DataFrame, text_col: str = "text",
                         label_col: str = "lang", alpha: float = 1.0) -> LanguageModel:
    """Word counts per language, Laplace-smoothed.

    The count table (one row per distinct word) is checkpointed to the
    shared checkpoint folder, so measuring it and scoring with it do not
    tokenize the training texts again.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    labels = labelled.where(F.col(label_col).isNotNull())
    per_lang = {r["lang"]: r["docs"] for r in labels.groupBy(F.col(label_col).alias("lang"))
                .agg(F.count("*").alias("docs")).collect()}
    langs = sorted(per_lang)
    words = labels.select(F.col(label_col).alias("lang"),
                          F.explode(words_of(F.col(text_col))).alias("word"))
    counts = (words.groupBy("word").pivot("lang", langs).agg(F.count(F.lit(1)))
              .na.fill(0).checkpoint(eager=True))
    totals = counts.agg(F.count("*").alias("_v"),
                        *[F.sum(F.col(f"`{l}`")).alias(f"_t{i}") for i, l in enumerate(langs)]
                        ).first()
    vocab = int(totals["_v"])
    total_docs = sum(per_lang.values())
    denom = [float(totals[f"_t{i}"] or 0) + alpha * vocab for i in range(len(langs))]
    lp = F.array(*[F.log((F.col(f"`{l}`") + alpha) / F.lit(d)) for l, d in zip(langs, denom)])
    return LanguageModel(
        langs, counts.select("word", lp.alias("lp")),
        [math.log(alpha / d) for d in denom],
        [math.log(per_lang[l] / total_docs) for l in langs], vocab)


def detect_language(docs: DataFrame, model: LanguageModel,
                    text_col: str = "document") -> DataFrame:
    """``doc_id, language, confidence``; NULL language for a text without words.

    ``confidence`` is the posterior probability of the chosen language.
    """
    n = len(model.languages)
    staged = docs.select("doc_id", words_of(F.col(text_col)).alias("_w"))
    words = staged.select("doc_id", F.explode_outer("_w").alias("word"))
    if model.vocabulary * n <= MAX_BROADCAST_NUMBERS:
        joined = words.join(F.broadcast(model.log_probs), "word", "left")
    else:
        joined = skew_split_join(words, model.log_probs, "word", "left")
    unknown = F.array(*[F.lit(v) for v in model.unknown])
    lp = F.when(F.col("word").isNull(), F.array_repeat(F.lit(0.0), n)).otherwise(
        F.coalesce(F.col("lp"), unknown))
    sums = (joined.select("doc_id", "word", lp.alias("lp"))
            .groupBy("doc_id")
            .agg(F.count("word").alias("_n"),
                 *[F.sum(F.col("lp")[i]).alias(f"s{i}") for i in range(n)]))
    scores = [F.col(f"s{i}") + F.lit(model.prior[i]) for i in range(n)]
    best = F.greatest(*[F.struct(s.alias("score"), F.lit(l).alias("language"))
                        for s, l in zip(scores, model.languages)]) if n > 1 else \
        F.struct(scores[0].alias("score"), F.lit(model.languages[0]).alias("language"))
    top = F.col("_best.score")
    return (sums.select("doc_id", "_n", *[s.alias(f"x{i}") for i, s in enumerate(scores)],
                        best.alias("_best"))
            .select("doc_id",
                    F.when(F.col("_n") > 0, F.col("_best.language")).alias("language"),
                    F.when(F.col("_n") > 0, F.lit(1.0) / F.aggregate(
                        F.array(*[F.col(f"x{i}") for i in range(n)]), F.lit(0.0),
                        lambda acc, s: acc + F.exp(s - top))).alias("confidence")))
