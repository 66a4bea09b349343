"""Fingerprints: equality, updates by paragraph, likeness and the edited text."""

from __future__ import annotations

import hashlib

from tidepool.llm.fingerprint import combine, document_fingerprints, fingerprint, likeness

WORDS = [f"w{i * 7919 % 1000}" for i in range(3000)]


def test_sum_of_paragraphs():
    a, b, c = "first one here", "the second paragraph", "and a third"
    assert fingerprint(f"{a}\n{b}\n{c}") == fingerprint(f"{c}\n{a}\n{b}")
    assert combine(fingerprint(f"{a}\n{b}"), fingerprint(c)) == fingerprint(f"{a}\n{b}\n{c}")
    assert combine(fingerprint(f"{a}\n{b}\n{c}"), fingerprint(b), -1) == fingerprint(f"{a}\n{c}")
    assert fingerprint(a) != fingerprint(b)


def test_likeness_follows_shared_text():
    text = " ".join(WORDS[:1000])
    near, far = " ".join(WORDS[:900] + [f"new{i}" for i in range(100)]), " ".join(WORDS[1500:2500])[::-1]
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(near)) > 0.7
    assert likeness(fingerprint(text), fingerprint(far)) < 0.3
    assert likeness(fingerprint(""), fingerprint("a")) == 0


def test_edits_use_the_next_document(spark, tmp_path):
    texts = {5: "abcdefgh", 7: None, 8: "", 20: "ÄÖÜäöüß" * 9, 21: "xy", 40: "z" * 50_000, 41: "last one"}
    spark.createDataFrame(list(texts.items())[::-1], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/a/documents.parquet")
    rows = {r.doc_id: r for r in document_fingerprints(spark, f"{tmp_path}/a").collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        k = len(text) // 4
        edited = text[: len(text) - k] + other[:k]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].edited_fingerprint == fingerprint(edited).hex()
        assert 0 <= rows[i].near_next <= 1


def test_single_row_and_empty_table(spark, tmp_path):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    one.write.parquet(f"{tmp_path}/one/documents.parquet")
    one.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    row = document_fingerprints(spark, f"{tmp_path}/one").first()
    assert row.edited_sha256 == hashlib.sha256(b"abca").hexdigest() and row.near_next == 1
    assert document_fingerprints(spark, f"{tmp_path}/none").count() == 0


def test_likeness_of_long_repeats():
    assert likeness(fingerprint("a" * 40_100), fingerprint("a" * 30_075 + "b" * 10_025)) > 0.5
