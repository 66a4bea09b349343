"""Exact duplicates against plain Python. All texts are made up here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import exact_duplicates as dup


def plain(rows):
    read = lambda t: re.sub("[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for doc_id, text in rows:
        if doc_id is not None:
            groups.setdefault(read(text), []).append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 2**62), min_size=1), st.sampled_from([0, 20, 55]))
def test_golomb_round_trip(values, shift):
    values = np.unique(np.array(sorted(values), np.uint64) >> np.uint64(shift))
    assert dup.golomb_decode(len(values), *dup.golomb_encode(values)).tolist() == values.tolist()


def test_golomb_codes_are_short():
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 40, 100_000, np.uint64))
    size = sum(map(len, dup.golomb_encode(values)[1:]))
    assert size * 8 < len(values) * (40 - 16 + 2.5)


ODD = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (1, None), (2, ""), (4, " "), (6, "\n\n"), (7, "é 漢"), (8, "é\x0b漢"),
       (10, "a\x1cb"), (10, "a b"), (11, "word " * 50_000), (12, "word\n" * 50_000), (None, "a b"), (13, "A b")]


@pytest.mark.parametrize("spare_bits,block_rows", [(10, 1 << 17), (-3, 2)])
def test_same_as_plain_grouping(spark, monkeypatch, spare_bits, block_rows):
    # With few bits nearly all documents are suspects, and only their texts can tell them apart.
    monkeypatch.setattr(dup, "SPARE_BITS", spare_bits)
    monkeypatch.setattr(dup, "BLOCK_ROWS", block_rows)
    rows = ODD + [(100 + i, f"own {i}") for i in range(60)] + [(200 + i, "copied line") for i in range(90)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, KEEP_ID string")
    found = dup.exact_duplicates(docs.repartition(5)).collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_empty_table(spark):
    assert dup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
