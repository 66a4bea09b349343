"""Near-duplicate groups against all pairs compared one by one. Texts are made up here."""

from __future__ import annotations

import random

from tidepool.llm.components import components
from tidepool.llm.near_duplicates import near_duplicates


def plain_groups(docs):
    sets = {}
    for doc_id, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                if group[a] < group[b] and one and 100 * len(one & other) >= 80 * len(one | other):
                    group[b], changed = group[a], True
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_groups(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = ["", None, "  \n", "one two", "ONE two", "one two three", "É a b c", "é a b c", "long " * 30_000]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(rng.choice([1, 6, 15])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * rng.choice([0, 1, 5])
    rng.shuffle(texts)
    docs = [(10 * i + 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(df).collect()} == plain_groups(docs)


def test_empty_null_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (7, "a b")], schema)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in rows) == [(4, 4, True), (4, 4, True), (7, 4, False)]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(501, 500), (500, 500)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}
