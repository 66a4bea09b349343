"""Learned text jobs: held-out quality, brute-force checks of matching and chunking."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import sentiment as senti
from tidepool.operators import tagging as tag
from tidepool.plans import nlp

TOKEN_RE = re.compile(r"[^\W_]+(?:['-][^\W_]+)*|[^\s\w]|_")


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    def t(name):
        return spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return t


def test_sentiment_held_out_and_score_gap(spark, sf_dir, tables):
    train = tables("sentiment_train")
    model = senti.train_sentiment(train.where("sample_id % 5 <> 0"))
    held = train.where("sample_id % 5 = 0").select(
        F.col("sample_id").alias("doc_id"), F.col("text").alias("document"), "label")
    got = senti.classify_sentiment(held, model, keep=("label",))
    acc = got.select(F.avg((F.col("sentiment_label") == F.col("label")).cast("int"))).first()[0]
    assert acc >= 0.75
    labelled = nlp.labelled_reviews(spark, sf_dir)
    share = {r["score"]: r["s"] for r in labelled.where(F.col("score").isin("5.0", "1.0"))
             .groupBy("score").agg(F.avg((F.col("sentiment_label") == "positive")
                                         .cast("double")).alias("s")).collect()}
    assert share["5.0"] - share["1.0"] >= 0.3


def test_sentiment_summaries(spark, sf_dir, tables):
    labelled = nlp.labelled_reviews(spark, sf_dir).collect()
    n_reviews = tables("reviews").count()
    assert len(labelled) == n_reviews
    dist = nlp.sentiment_distribution(spark, sf_dir).collect()
    assert sum(r["count"] for r in dist) == n_reviews
    assert [r["sentiment_label"] for r in dist] == sorted(
        [r["sentiment_label"] for r in dist], key=lambda v: (v is not None, v))

    def price(p):
        try:
            return float(p.strip()) if p is not None and re.fullmatch(
                r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", p.strip()) else None
        except ValueError:
            return None

    pairs = [(1.0 if r["sentiment_label"] == "positive" else 0.0, price(r["price"]))
             for r in labelled if r["sentiment_label"] is not None and price(r["price"]) is not None]
    corr = nlp.sentiment_price_correlation(spark, sf_dir).first()
    assert corr["n"] == len(pairs)
    xs, ys = zip(*pairs)
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    cov = sum((a - mx) * (b - my) for a, b in pairs)
    want = cov / math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert corr["correlation"] == pytest.approx(want, rel=1e-9)
    by_label = {r["sentiment_label"]: r["avg_price"] for r in nlp.price_by_sentiment(spark, sf_dir).collect()}
    pos = [p for s, p in pairs if s == 1.0]
    assert by_label["positive"] == pytest.approx(sum(pos) / len(pos))


def _sentence_tokens(tagged):
    w = Window.partitionBy("sentence_id").orderBy("position")
    return tagged.select(F.col("sentence_id").alias("doc_id"), F.col("position").alias("pos"),
                         "token", F.lag("token").over(w).alias("prev_token"),
                         F.lead("token").over(w).alias("next_token"), "pos_tag", "entity_tag")


def test_pos_tagger_held_out(tables):
    tagged = tables("tagged_tokens")
    model = tag.train_lookup_tagger(tagged.where("sentence_id % 5 <> 0"), "pos_tag")
    held = _sentence_tokens(tagged.where("sentence_id % 5 = 0"))
    got = tag.apply_lookup(held, model)
    acc = got.select(F.avg((F.col("tag") == F.col("pos_tag")).cast("int"))).first()[0]
    assert acc >= 0.9


def test_pos_tags_on_reviews(spark, sf_dir, tables):
    seen = {r[0] for r in tables("tagged_tokens").select("pos_tag").distinct().collect()}
    tags = nlp.pos_tags(spark, sf_dir)
    assert tags.where(F.col("tag").isNull()).count() == 0
    assert {r[0] for r in tags.select("tag").distinct().collect()} <= seen


def test_learned_entities_held_out(tables):
    tagged = tables("tagged_tokens")
    model = tag.train_lookup_tagger(tagged.where("sentence_id % 5 <> 0"), "entity_tag")
    held = _sentence_tokens(tagged.where("sentence_id % 5 = 0"))
    got = tag.tag_entities_learned(held, model).join(
        held.select("doc_id", "pos", "entity_tag"), ["doc_id", "pos"])
    ok = (F.col("iob") == F.col("entity_tag")).cast("int")
    ent = got.where("entity_tag <> 'O'").select(F.avg(ok)).first()[0]
    o = got.where("entity_tag = 'O'").select(F.avg(ok)).first()[0]
    assert ent >= 0.9 and o >= 0.95


def _greedy(tokens, phrases):
    by_len = {}
    for p, t in phrases:
        by_len.setdefault(len(p.split(" ")), {})[tuple(p.split(" "))] = t
    out, i = [], 0
    while i < len(tokens):
        for k in sorted(by_len, reverse=True):
            key = tuple(tokens[i:i + k])
            if len(key) == k and key in by_len[k]:
                t = by_len[k][key]
                out += [f"B-{t}"] + [f"I-{t}"] * (k - 1)
                i += k
                break
        else:
            out.append("O")
            i += 1
    return out


def test_gazetteer_matches_brute_force(spark, sf_dir, tables):
    phrases = [(r[0], r[1]) for r in tables("gazetteer").collect()]
    docs = nlp.review_documents(spark, sf_dir).select("doc_id", "document").collect()
    want = {}
    for d in docs:
        toks = TOKEN_RE.findall(d["document"])
        for i, (t, g) in enumerate(zip(toks, _greedy(toks, phrases))):
            want[(d["doc_id"], i)] = (t, g)
    got = {(r["doc_id"], r["pos"]): (r["token"], r["iob"])
           for r in nlp.gazetteer_entities(spark, sf_dir).collect()}
    assert got == want


def test_gazetteer_overlaps(spark):
    # Made-up phrases that overlap, to pin the greedy longest-match rule.
    gaz = spark.createDataFrame([("A B", "PER"), ("B C D", "ORG"), ("D", "LOC"), ("A", "LOC")],
                                "phrase string, entity_type string")
    docs = spark.createDataFrame([(0, "A B C D"), (1, "x B C D A"), (2, "")],
                                 "doc_id bigint, document string")
    rows = tag.tag_entities_gazetteer(docs, gaz).orderBy("doc_id", "pos").collect()
    assert [r["iob"] for r in rows if r["doc_id"] == 0] == ["B-PER", "I-PER", "O", "B-LOC"]
    assert [r["iob"] for r in rows if r["doc_id"] == 1] == ["O", "B-ORG", "I-ORG", "I-ORG", "B-LOC"]
    chunks = tag.entity_chunks(spark.createDataFrame(
        [(0, 0, "a", "I-PER"), (0, 1, "b", "I-PER"), (0, 2, "c", "B-PER"), (0, 3, "d", "I-LOC"),
         (0, 5, "e", "I-LOC"), (0, 6, "f", "O")], "doc_id bigint, pos int, token string, iob string"))
    assert sorted(tuple(r) for r in chunks.collect()) == [
        (0, 0, 1, "PER", "a b"), (0, 2, 2, "PER", "c"), (0, 3, 3, "LOC", "d"), (0, 5, 5, "LOC", "e")]


def test_frequent_entities_from_chunks(spark, sf_dir):
    chunks = nlp.entity_chunks(spark, sf_dir).collect()
    counts = {}
    for c in chunks:
        n, docs = counts.get((c["entity"], c["type"]), (0, set()))
        docs.add(c["doc_id"])
        counts[(c["entity"], c["type"])] = (n + 1, docs)
    want = sorted(((e, t, n, len(d)) for (e, t), (n, d) in counts.items()),
                  key=lambda x: (-x[2], x[0], x[1]))[:20]
    got = [tuple(r) for r in nlp.frequent_entities(spark, sf_dir).collect()]
    assert got == want


def test_review_entities_cover_gazetteer(spark, sf_dir, tables):
    phrases = [(r[0], r[1]) for r in tables("gazetteer").collect()]
    ents = {r["doc_id"]: set(zip(r["entities"], r["entity_types"]))
            for r in nlp.review_entities(spark, sf_dir).collect()}
    docs = nlp.review_documents(spark, sf_dir).select("doc_id", "document").collect()
    assert len(ents) == len(docs)
    found = total = 0
    for d in docs:
        toks = TOKEN_RE.findall(d["document"])
        text = " " + " ".join(toks) + " "
        for p, t in phrases:
            if f" {p} " in text:
                total += 1
                found += (p, t) in ents[d["doc_id"]]
    assert total > 0 and found / total >= 0.8


def test_tokens_split_each_text_once(spark, sf_dir):
    # Made-up texts: missing, empty, blank, one token and several.
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "  "), (3, "one"), (4, "It's so-so, no?"), (4, "one")],
                                 "doc_id long, document string")
    got = sorted(map(tuple, tag.tokens_with_context(docs).collect()), key=repr)
    assert got == [(3, 0, "one", None, None), (4, 0, "It's", None, "so-so"), (4, 0, "one", None, None),
                   (4, 1, "so-so", "It's", ","), (4, 2, ",", "so-so", "no"), (4, 3, "no", ",", "?"), (4, 4, "?", "no", None)]
    plan = nlp.token_vectors(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_token_vectors(spark, sf_dir, tables):
    vocab = {r["word"]: r["vector"] for r in tables("word_vectors").collect()}
    rows = nlp.token_vectors(spark, sf_dir).collect()
    assert len(rows) == nlp.review_tokens(spark, sf_dir).count()
    for r in rows[:5000]:
        want = vocab.get(r["token"].lower(), [0.0] * 100)
        assert r["vector"] == pytest.approx(want)


def test_language_held_out(spark, sf_dir, tables):
    from tidepool.operators.language import detect_language, train_language_model
    docs = tables("documents")
    model = train_language_model(docs.where("doc_id % 5 <> 0"))
    held = docs.where("doc_id % 5 = 0").select("doc_id", F.col("text").alias("document"), "lang")
    got = detect_language(held, model).join(held.select("doc_id", "lang"), "doc_id")
    acc = got.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert acc >= 0.95
    # Made-up texts: one without any word gets no language.
    odd = spark.createDataFrame([(1, ""), (2, "... !!! 42"), (3, "the and of the")],
                                "doc_id bigint, document string")
    rows = {r["doc_id"]: r for r in detect_language(odd, model).collect()}
    assert rows[1]["language"] is None and rows[2]["language"] is None
    assert rows[3]["language"] == "en" and 0 < rows[3]["confidence"] <= 1


def test_review_language_covers_every_review(spark, sf_dir, tables):
    langs = nlp.review_language(spark, sf_dir)
    assert langs.count() == tables("reviews").count()


def test_correlation_is_null_without_variation(spark):
    from tidepool.operators.sentiment import sentiment_price_correlation

    rows = [("positive", "5.0"), ("positive", "7.0"), ("negative", "5.0")]
    for picked, known in (([0, 1], False), ([0, 2], False), ([0], False), ([], False), ([0, 1, 2], True)):
        df = spark.createDataFrame([rows[i] for i in picked], "sentiment_label string, price string")
        assert (sentiment_price_correlation(df).first().correlation is not None) == known
