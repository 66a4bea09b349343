"""Quality and language models: held-out accuracy and odd rows. All texts are made up here."""

from __future__ import annotations

import os
import random

import numpy as np

from tidepool.llm.language import ContextTrees, document_languages, fit_languages, predict_language
from tidepool.llm.quality import AdditiveModel, fit_quality, quality_scores, score_quality


def test_language_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", "x"),
         (3, None, "de", "x"), (4, "der", None, "x")], "doc_id long, text string, lang string, Score string")
    trees = fit_languages(docs)
    assert trees.languages == ["de", "en"]
    texts = ["THE dog", "die Katze", "", None, "123 © !", "漢字 кот", "the " * 400_000]
    rows = predict_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), trees) \
        .orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:5]] == ["en", "de", "und", "und", "und"]
    assert rows[5].lang_pred in trees.languages and rows[6].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows)
    assert predict_language(docs, fit_languages(docs.limit(0))).where("lang_pred = 'und'").count() == 4
    assert "Score" not in predict_language(docs, trees).columns


def test_code_lengths_are_those_of_the_counts():
    # "ab" seen 3 times after three blanks, "ac" once.
    gram = lambda s: int.from_bytes(s.encode(), "big")
    trees = ContextTrees({"x": {gram("   a"): 4, gram("  ab"): 3, gram("  ac"): 1}})
    assert np.isclose(trees.code_lengths("")[0], trees.code_lengths(" ")[0])
    symbol = {c: trees.symbols[ord(c)] for c in " abc"}
    row, table = trees.tables[0]
    after = row[trees.contexts[(symbol[" "] * trees.size + symbol[" "]) * trees.size + symbol["a"]]]
    assert np.isclose(table[after + symbol["b"]], np.log2(6 / 3))
    assert np.isclose(table[after + symbol["c"]], np.log2(6 / 1))


def test_many_languages_keep_long_contexts():
    draw = np.random.default_rng(4)
    grams = draw.integers(128, 256, (40, 3000, 4)) @ [1 << 24, 1 << 16, 1 << 8, 1]
    counts = {f"l{i:02}": dict.fromkeys(g.tolist(), 3) for i, g in enumerate(grams)}
    alone, together = ContextTrees({"l07": counts["l07"]}), ContextTrees(counts)
    for trees in (alone, together):
        k = trees.languages.index("l07")
        row, table = trees.tables[k]
        a, b, c, d = (trees.symbols[int(grams[7, 0]) >> s & 255] for s in (24, 16, 8, 0))
        assert table[row[trees.contexts[(a * trees.size + b) * trees.size + c]] + d] < 2


def test_quality_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.93
    assert all((r.score >= 0.7) == bool(r.predicted) for r in rows)


def test_additive_model_learns_an_interaction():
    rng = random.Random(3)
    x = np.array([[rng.random(), rng.random(), rng.random()] for _ in range(4000)])
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = AdditiveModel().fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert (0, 1) in model.pair_tables


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Some text here."), (2, None), (3, ""), (4, "x" * 300_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (9, 0)], "doc_id long, quality int")
    for model in (fit_quality(docs, labels), fit_quality(docs, labels.limit(0))):
        rows = score_quality(docs, model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), model).count() == 0
