"""Periodic runs against a brute-force search. All texts are made up here."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tidepool.llm.periodic_runs import find_runs, run_digest, runs_of
from tidepool.llm.words import mix


def plain_runs(words):
    """Every run by comparing the words with themselves at every distance."""
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or words[i] != words[i + p]:
                if i - start + p >= max(12, 2 * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted([a, b - a, p] for (a, b), p in found.items())


def runs_in(texts):
    texts = sorted(texts, key=len, reverse=True)
    words = mix(np.array([w + 1 for t in texts for w in t], np.uint64))
    found = runs_of(words, np.array([len(t) for t in texts]))
    return texts, [found[found[:, 0] == i, 1:].tolist() for i in range(len(texts))]


pieces = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9)), max_size=7)


@settings(max_examples=1500, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=3))
@example([[([0, 1], 30), ([0], 1), ([0, 1], 30), ([0], 1)]])
@example([[([0, 0, 1], 40), ([0], 1), ([0, 0, 1], 35)], [([0] * 40, 9), ([1], 1), ([0] * 40, 9)]])
def test_same_as_brute_force(made):
    # Repeated pieces of repeated pieces: periods within periods, and breaks between them.
    texts, found = runs_in([[w for piece, n in text for w in piece * n] for text in made])
    for text, runs in zip(texts, found, strict=True):
        assert runs == plain_runs(text)


@pytest.mark.parametrize("rule", ["thue", "fibonacci", "nested", "random"])
def test_words_with_many_squares(rule):
    if rule == "thue":
        text = [bin(i).count("1") % 2 for i in range(2500)]
    elif rule == "fibonacci":
        a, b = [0], [0, 1]
        while len(b) < 1500:
            a, b = b, b + a
        text = b
    elif rule == "nested":
        text = [0]
        for k in range(1, 7):
            text = text * 3 + [k % 3]
    else:
        text = np.random.default_rng(1).integers(0, 2, 2000).tolist()
    assert runs_in([text])[1][0] == plain_runs(text)


def test_documents(spark):
    texts = ["say it again " * 10, None, "", "x " * 11, "x\n" * 12 + "y", "é 漢 " * 20_000, "no runs here",
             "start " + "one two three four five six seven\t" * 2 + "end"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, RUNS string")
    rows = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [rows[i].runs for i in range(len(texts))] == [plain_runs((t or "").split()) if i != 5 else [[0, 40_000, 2]]
                                                         for i, t in enumerate(texts)]
    assert [rows[i].collapsed_text for i in range(len(texts))] == [
        "say it again", "", "", " ".join("x" * 11), "x y", "é 漢", "no runs here", "start one two three four five six seven end"]
    digest = {r.doc_id: r for r in run_digest(find_runs(docs, keep_text=False)).collect()}
    assert (digest[0].start, digest[0].length, digest[0].period, digest[0].exponent_milli) == (0, 30, 3, 10_000)
    assert digest[1].n_runs == 0 and digest[1].length is None and digest[1].runs_sha256 == digest[2].runs_sha256
    assert find_runs(docs.limit(0)).count() == 0
