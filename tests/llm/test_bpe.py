"""Encoding and decoding against the tokenizers library, on texts made up here."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidepool.llm.bpe import (VOCABULARY, BytePairCodec, decode_documents, encode_documents,
                              token_round_trip)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
TEXTS = ["The cat isn't here,\n\nit'll be  back.", "", "é é ΑΣ ΣΑΣ İ ẞ", "a" * 5000,
         "<|endoftext|>and<|startoftext|> then <|endo", "1234 5,6", "\t \n", "漢字 と кот",
         "x\x1cy\x85z　w", "word " * 3000]


@pytest.fixture(scope="module")
def codec():
    with open(FILE, encoding="utf-8") as file:
        return BytePairCodec(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def same(codec, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    packed = codec.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_same_as_library(codec, library, text):
    same(codec, library, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F), max_size=40))
def test_same_as_library_on_any_latin_text(codec, library, text):
    same(codec, library, text)


def test_same_as_library_on_every_character(codec, library):
    # All planes that hold characters, each between two letters and alone.
    points = [*range(1, 0xD800), *range(0xE000, 0x33480), *range(0xE0000, 0xE0200)]
    for start in range(0, len(points), 5000):
        same(codec, library, " ".join(f"a{chr(c)}b {chr(c)}" for c in points[start: start + 5000]))


def test_columns_nulls_and_clashes(spark, library):
    docs = spark.createDataFrame(
        [(1, "Some words", "old", None), (2, None, "old", 5), (2, "Some words", None, 5)],
        "doc_id long, text string, N_TOKENS string, other int")
    rows = encode_documents(docs).orderBy("doc_id", "text").collect()
    assert [r.asDict().keys() for r in rows][0] == {"doc_id", "text", "other", "n_tokens", "token_ids"}
    n = len(library.encode("Some words", add_special_tokens=False).ids)
    assert [(r.doc_id, r.text, r.other, r.n_tokens) for r in rows] == \
        [(1, "Some words", None, n), (2, None, 5, 0), (2, "Some words", 5, n)]
    empty = decode_documents(encode_documents(docs.limit(0)))
    assert empty.count() == 0 and "decoded_text" in empty.columns


def test_query_digests(spark, library, tmp_path):
    spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    for row in token_round_trip(spark, str(tmp_path)).collect():
        text = [*TEXTS, ""][row.doc_id]
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
