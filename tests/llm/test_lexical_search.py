"""Ranked search against plain Python. All texts are made up here."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, top=10):
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, length = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in docs) + 1)))
    rows = []
    for item_id, text in items:
        query = {t: weight(t) for t in set(terms(text))}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n_docs // length)))
                        for t, w in query.items() if c[t]), i) for i, c in docs if c]
        rows += [(item_id, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])
                 if item_id is not None]
    return sorted(rows)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12))
def test_shared_sums_add_up_to_the_queries(queries):
    pairs, lists = lexical_search.share_sums([np.array(sorted(q)) for q in queries], 13)
    held = [Counter([i]) for i in range(13)]
    for a, b in pairs.tolist():
        held.append(held[a] + held[b])
    assert [sum((held[n] for n in nodes.tolist()), Counter()) for nodes in lists] == [Counter(q) for q in queries]


def test_equal_queries_are_summed_once():
    pairs, lists = lexical_search.share_sums([np.arange(8)] * 5, 8)
    assert len(pairs) == 7 and {tuple(n.tolist()) for n in lists} == {(14,)}


@pytest.mark.parametrize("block_terms,sum_bytes", [(200_000, 32 << 20), (6, 500)])
def test_same_as_plain_search(spark, monkeypatch, block_terms, sum_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "SUM_BYTES", sum_bytes)
    draw = np.random.default_rng(3)
    words = ["the", "of", "É", "cat", "42", "漢字", "x", "dog's", "re-use", "rare"]
    docs = [(i, " ".join(draw.choice(words, draw.integers(1, 30)))) for i in range(120)]
    docs += [(200 + i, "The cat, THE CAT of 42") for i in range(30)]
    docs += [(300, None), (301, ""), (302, "?!"), (None, "cat"), (0, "cat"), (303, "the " * 50_000 + "unique")]
    items = [(1, "the cat"), (2, "The Cat of É"), (3, None), (4, "?"), (5, "unknown"), (6, "unique cat cat"),
             (7, "dog's re-use of 漢字"), (None, "cat"), (8, "the cat of 42 x")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                  spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, SCORE int"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
