"""The text job holds what the single queries give, and replaces an earlier run."""

from __future__ import annotations

import csv

from tidepool.plans import nlp, reviews, text, text_analysis
from tidepool.sources.tables import read_table


def test_equals_the_single_queries(spark, sf_dir, tmp_path):
    tables = [read_table(spark, sf_dir, name) for name in ("reviews", "sentiment_train", "tagged_tokens")]
    rows = {r.doc_id: r for r in text_analysis.run_text_analysis(spark, *tables, f"{tmp_path}").collect()}
    stems = {r.doc_id: (r.tokens, r.stems) for r in text.preprocess_reviews(spark, sf_dir).collect()}
    assert {i: (r.tokens, r.stems) for i, r in rows.items()} == stems
    tags = {(r.doc_id, r.pos): r.tag for r in nlp.pos_tags(spark, sf_dir).collect()}
    assert {(i, pos): t for i, r in rows.items() for pos, t in enumerate(r.tags)} == tags
    assert {(i, r.sentiment_label) for i, r in rows.items()} == set(map(tuple, nlp.sentiment_labels(spark, sf_dir).collect()))
    assert {i: (r.entities, r.entity_types) for i, r in rows.items()} == {
        r.doc_id: (r.entities, r.entity_types) for r in nlp.review_entities(spark, sf_dir).collect()}
    stored = lambda name: sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}").collect()))
    assert stored("sentiment_distribution") == sorted(map(str, nlp.sentiment_distribution(spark, sf_dir).collect()))
    assert len(stored("frequent_entities")) == 20


def test_command_replaces_an_earlier_run(spark, sf_dir, tmp_path):
    # Made-up reviews: one spans lines, one is empty.
    for texts in (["Good\n\nbook, Anna.", "", "bad"], ["fine", ""]):
        with open(tmp_path / "reviews.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([list(reviews.EXPORT_COLUMNS),
                                        *[["B", "T", "2.5", "U", "p", "1/1", "5.0", "1", "s", t] for t in texts]])
        text_analysis.main(["--reviews", f"{tmp_path}/reviews.csv", "--sentiment", f"{sf_dir}/sentiment_train.parquet",
                            "--tagged", f"{sf_dir}/tagged_tokens.parquet", "--out", f"{tmp_path}/out"])
        rows = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/out/annotated_reviews").collect()}
        assert len(rows) == len(texts)
        assert rows[1].tokens == rows[1].tags == rows[1].entities == [] and rows[1].sentiment_label is None
        assert len(rows[0].tags) == len(rows[0].tokens) and rows[0].sentiment_label
    counts = spark.read.parquet(f"{tmp_path}/out/sentiment_distribution").collect()
    assert sum(r["count"] for r in counts) == 2
