"""The corpus pipeline on texts made up here: what each stage removes, and what stays."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n=60: " ".join(rng.choice(["the", "river", "walks", "under", "green", "stone", "houses", "and",
                                             "slow", "morning", "birds", "sing"]) + str(rng.randrange(9)) for _ in range(n))
    clean, item = [text() for _ in range(8)], text(20)
    rows = [(i, t, "en", "web") for i, t in enumerate(clean)]
    rows += [(20, clean[0], "en", "web"), (21, clean[1] + " end", None, None), (22, "123 !", "en", "web"),
             (23, None, "en", "web"), (24, "", "en", None), (25, item + " " + text(20), "en", "web"),
             (26, text() + " password = made-up-value9 " + text(), "en", "web")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                          "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    ids = {r[0] for r in rows}
    assert left == [ids - {22, 23, 24}, ids - {20, 21, 22, 23, 24}, *[ids - {20, 21, 22, 23, 24, 25}] * 2]
    masked = docs.where("doc_id = 26").first()
    assert "made-up-value9" not in masked.text and "[SECRET]" in masked.text and masked.n_chars == len(masked.text)
    assert {r.text for r in docs.where("doc_id < 20").collect()} == set(clean)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where("n_tokens > 0 and length(token_ids) = 4 * n_tokens").count() == 9


def test_scattered_edits_are_no_duplicates(spark, tmp_path):
    words = [f"word{i}" for i in range(200)]
    edited = [f"other{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words))],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {1, 2}


def test_rows_without_or_with_repeated_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "no id at all here"), (1, "the same row twice over"),
                                  (1, "the same row twice over"), (2, "one more text of its own")],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 1, 2]


def test_corpus_without_labels_stays(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "\u00e9", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, str(tmp_path)).collect()} == {1, 4}
