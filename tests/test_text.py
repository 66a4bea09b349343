"""Text cleaning: DuckDB cross-checks, worked cases and a Porter brute-force check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions import porter
from tidepool.functions.porter import porter_stem, stem_array
from tidepool.operators import text as ops
from tidepool.plans import text as jobs

from tests import porter_plain
from tests.conftest import normalized

DOCS_SQL = """
SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS doc_id, coalesce(review_text, '') AS document
FROM reviews
"""
TOKENS_SQL = f"""
WITH d AS ({DOCS_SQL}),
t AS (SELECT doc_id, regexp_extract_all(document,
        '[\\p{{L}}\\p{{N}}]+(?:[''-][\\p{{L}}\\p{{N}}]+)*|[^\\s\\p{{L}}\\p{{N}}]') AS ts FROM d)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, ts[i] AS token
FROM t, range(1, len(ts) + 1) r(i)
"""
NORMALIZED_SQL = f"""
SELECT doc_id, pos, lower(regexp_replace(token, '[^\\p{{L}}]', '', 'g')) AS normalized
FROM ({TOKENS_SQL}) WHERE length(regexp_replace(token, '[^\\p{{L}}]', '', 'g')) > 0
"""


def test_documents_match_duckdb(spark, duck, sf_dir):
    got = jobs.assemble_documents(spark, sf_dir).collect()
    want = duck.execute(DOCS_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(want)


def test_tokens_match_duckdb(spark, duck, sf_dir):
    got = jobs.tokenize_reviews(spark, sf_dir).collect()
    want = duck.execute(TOKENS_SQL).fetchall()
    assert normalized(got) == normalized(want)


def test_normalized_match_duckdb(spark, duck, sf_dir):
    got = jobs.normalize_tokens(spark, sf_dir).collect()
    want = duck.execute(NORMALIZED_SQL).fetchall()
    assert normalized(got) == normalized(want)


def test_stopwords_match_duckdb(spark, duck, sf_dir):
    words = ops.default_stop_words()
    assert 170 <= len(words) <= 190 and "the" in words
    listed = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    sql = (f"SELECT doc_id, pos, normalized FROM ({NORMALIZED_SQL}) "
           f"WHERE lower(normalized) NOT IN ({listed})")
    got = jobs.remove_stopwords(spark, sf_dir).collect()
    assert normalized(got) == normalized(duck.execute(sql).fetchall())


def test_worked_tokens(spark):
    df = spark.createDataFrame([(0, "The cats were running, quickly!"),
                                (1, "It's a well-known Zoë 5  x…😊"), (2, "")],
                               "doc_id bigint, document string")
    rows = ops.tokenize(df).orderBy("doc_id", "pos").collect()
    assert [r["token"] for r in rows if r["doc_id"] == 0] == \
        ["The", "cats", "were", "running", ",", "quickly", "!"]
    assert [r["token"] for r in rows if r["doc_id"] == 1] == \
        ["It's", "a", "well-known", "Zoë", "5", "x", "…", "😊"]
    norm = ops.normalize_tokens(ops.tokenize(df)).where("doc_id = 1").orderBy("pos").collect()
    assert [(r["pos"], r["normalized"]) for r in norm] == \
        [(0, "its"), (1, "a"), (2, "wellknown"), (3, "zoë"), (5, "x")]


def test_preprocess_arrays_follow_single_stages(spark, sf_dir):
    pre = jobs.preprocess_reviews(spark, sf_dir)
    long_stems = (jobs.stem_tokens(spark, sf_dir).groupBy("doc_id")
                  .agg(F.sort_array(F.collect_list(F.struct("pos", "stem"))).alias("s"))
                  .select("doc_id", F.transform("s", lambda x: x["stem"]).alias("stems")))
    joined = pre.join(long_stems, "doc_id", "left").select(
        pre["stems"], F.coalesce(long_stems["stems"], F.array().cast("array<string>")).alias("l"))
    assert joined.where(F.col("stems") != F.col("l")).count() == 0
    empty = pre.where(F.col("document") == "").select("tokens", "stems").collect()
    assert all(r["tokens"] == [] and r["stems"] == [] for r in empty)
    assert pre.count() == spark.read.parquet(f"{sf_dir}/reviews.parquet").count()


PAPER_EXAMPLES = {"caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress",
                  "cats": "cat", "feed": "feed", "plastered": "plaster", "bled": "bled",
                  "motoring": "motor", "sing": "sing", "hopping": "hop", "falling": "fall",
                  "hissing": "hiss", "running": "run", "characters": "charact",
                  "happily": "happili", "relational": "relat", "generalizations": "gener",
                  "oscillators": "oscil", "controll": "control", "roll": "roll"}


def test_porter_examples(spark):
    df = spark.createDataFrame([(w,) for w in PAPER_EXAMPLES], "w string")
    got = {r[0]: r[1] for r in df.select("w", porter_stem("w")).collect()}
    assert got == PAPER_EXAMPLES


def test_porter_equals_plain_rules_on_corpus(spark, sf_dir):
    words = [r[0] for r in jobs.remove_stopwords(spark, sf_dir)
             .select("clean_token").distinct().collect()]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r[0]: r[1] for r in df.select("w", porter_stem("w")).collect()}
    bad = {w: (s, porter_plain.stem(w)) for w, s in got.items()
           if s != porter_plain.stem(w)}
    assert not bad


def test_stem_array_handles_empty_and_short(spark):
    df = spark.createDataFrame([([],), (["as", "is", "running"],)], "a array<string>")
    got = [r[0] for r in df.select(stem_array("a")).collect()]
    assert got == [[], ["as", "is", "run"]]


@pytest.mark.parametrize("part", ["ab-", "a", "- "])
def test_long_chains_of_words_are_tokenized(spark, part):
    text = part * (1_000_000 // len(part)) + "c"
    docs = spark.createDataFrame([(0, text)], "doc_id long, document string")
    assert ops.tokenize(docs).count() == (1 if part != "- " else 500_001)


def test_preprocess_splits_each_text_once(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "concat('Some words ', id) AS document")
    plan = ops.preprocess(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_every_suffix_is_stemmed_by_the_plain_rules(spark):
    # Made-up words: each suffix of the rules after stems of different measure.
    suffixes = {s for _, group in porter.STEPS for s in group} | {"sses", "ies", "ss", "eed", "ated", "bling", "izing"}
    words = sorted({stem + suffix for stem in ("", "b", "tr", "sky", "oper", "control", "relat", "fil") for suffix in suffixes})
    found = spark.createDataFrame([(w,) for w in words], "w string").select("w", porter_stem("w")).collect()
    assert {w: s for w, s in found} == {w: porter_plain.stem(w) for w in words}
