"""Token files: exact round trip, order, and reading from any place. Rows are made up here."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidepool.llm.bpe import VOCABULARY
from tidepool.llm.token_files import Grammar, LibraryEncoder, read_token_files, token_file_index, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def encoder(library):
    return LibraryEncoder(library.to_str())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 50))
def test_grammar_round_trip_and_ranges(ids, start, n):
    ids = np.array(ids, np.uint32)
    grammar = Grammar.build(ids, min_uses=2)
    assert grammar.read().tolist() == ids.tolist()
    start = min(start, len(ids))
    if len(ids):
        assert grammar.read(start, min(n, len(ids) - start)).tolist() == ids[start: start + n].tolist()


def test_grammar_shrinks_repeats():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    grammar = Grammar.build(ids)
    assert len(grammar.sequence) < len(ids) / 400
    assert (grammar.expands_to >= 2).all()


@pytest.mark.parametrize("ids", [np.tile(np.arange(8), 60_000), np.zeros(100_000), np.random.default_rng(0).integers(0, 9, 50_000)],
                         ids=["copies", "one id", "random"])
def test_no_frequent_pair_is_left(ids):
    grammar = Grammar.build(ids.astype(np.uint32))
    assert grammar.read().tolist() == ids.tolist()
    last, uses = {}, {}
    for i, pair in enumerate(zip(grammar.sequence[:-1].tolist(), grammar.sequence[1:].tolist(), strict=True)):
        # Overlapping places of a pair, as in three equal symbols, can only be used once.
        if last.get(pair, -2) < i - 1:
            uses[pair], last[pair] = uses.get(pair, 0) + 1, i
    assert max(uses.values(), default=0) < 8


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x250), max_size=12), max_size=6))
def test_pieces_are_encoded_like_whole_texts(library, encoder, words):
    texts = [" ".join(words), " ".join(w.title() + ".)" for w in words), "".join(words)]
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == \
            [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_documents_in_id_order(spark, library, tmp_path):
    texts = ["The cat. The cat. The cat.", None, "", "isn't <|endoftext|> x", "word " * 4000, "é\nÀ b"]
    rows = [(9 - i, t) for i, t in enumerate(texts)]
    path = f"{tmp_path}/files"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, block_ids=5)
    start = 0
    read = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    assert len(read) == len(rows)
    for doc_id, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(read[doc_id].token_ids, "<u4").tolist() == ids
        assert read[doc_id].start == start
        start += len(ids)


def test_index_of_repeated_and_empty_tables(spark, tmp_path):
    same = spark.createDataFrame([(1, "a b", "x")] * 2, "doc_id long, text string, token_ids string")
    same.write.parquet(f"{tmp_path}/two/documents.parquet")
    same.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = token_file_index(spark, f"{tmp_path}/two").orderBy("start").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(0, 3), (3, 3)]
    assert rows[0].ids_crc32 == rows[1].ids_crc32 > zlib.crc32(b"")
    assert token_file_index(spark, f"{tmp_path}/none").count() == 0
