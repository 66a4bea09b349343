"""Groups, influence and suggestions against plain Python and SQL. Small graphs are made up here."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tidepool.operators import graph, spatial
from tidepool.plans import social
from tidepool.plans import spatial as spatial_plans


def plain_groups(links):
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def test_components(spark):
    draw = np.random.default_rng(5)
    chain = draw.permutation(np.arange(1000, 1300)).tolist()
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(2000, 2400)), (2399, 3000), (5, 5), (1, 2), (2, 1), (1, 2)]
    links += [(int(a), int(b)) for a, b in draw.integers(4000, 4200, (90, 2)) if a != b]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_groups([link for link in links if link != (5, 5)])
    assert graph.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def plain_influence(ids, links):
    place = {m: i for i, m in enumerate(ids)}
    n, step = len(ids), np.zeros((len(ids), len(ids)))
    for a, b in {(a, b) for a, b in links if a != b and a in place and b in place}:
        step[place[b], place[a]] = 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15)), strict=True))


@pytest.mark.parametrize("shape", ["celebrity", "ring", "nobody"])
def test_influence(spark, shape):
    draw, ids = np.random.default_rng(2), list(range(100, 160))
    links = {"celebrity": [(i, 100) for i in ids] + [tuple(x) for x in draw.integers(95, 160, (150, 2)).tolist()],
             "ring": [(i, i + 1) for i in ids[:20]] + [(120, 100), (120, 100)], "nobody": []}[shape]
    profiles = spark.createDataFrame([(i, None if i % 2 else f"n{i}") for i in ids], "id long, nickname string")
    follows = spark.createDataFrame(links, "id1 long, id2 long")
    found = {r.id: r.influence for r in graph.member_influence(profiles, follows).collect()}
    exact = plain_influence(ids, links)
    assert found.keys() == exact.keys()
    assert all(abs(found[i] - exact[i]) <= 1e-4 * exact[i] for i in ids)
    assert sum(found.values()) == pytest.approx(len(ids), rel=1e-4)


def test_influence_of_separate_groups_needs_few_rounds(spark, monkeypatch):
    # Made up: two groups without follows between them; nobody is idle in the first, many are in the second.
    draw, ids, rounds, write = np.random.default_rng(4), list(range(200)), [], graph.stored
    links = [(int(a), int(b)) for a, b in draw.integers(0, 100, (900, 2))] + [(i, (i + 1) % 100) for i in range(100)]
    links += [(int(a), int(b)) for a, b in zip(draw.integers(100, 130, 300), draw.integers(100, 200, 300), strict=True)]
    monkeypatch.setattr(graph, "stored", lambda df, purpose: (rounds.append(purpose), write(df, purpose))[1])
    profiles = spark.createDataFrame([(i, None) for i in ids], "id long, nickname string")
    found = {r.id: r.influence for r in graph.member_influence(profiles, spark.createDataFrame(links, "id1 long, id2 long")).collect()}
    exact = plain_influence(ids, links)
    assert all(abs(found[i] - exact[i]) <= 1e-4 * exact[i] for i in ids)
    assert rounds.count("influence") <= 25


def test_suggestions(spark, duck, sf_dir):
    assert_same_rows(social.follow_suggestions(spark, sf_dir), duck, graph.FOLLOW_SUGGESTIONS_SQL)


def plain_suggestions(regions, links, k=10):
    links = {(a, b) for a, b in links if a != b and regions.get(a) is not None and regions[a] == regions.get(b)}
    followed = {}
    for a, b in links:
        followed.setdefault(a, set()).add(b)
    rows = []
    for m, through in followed.items():
        shared = Counter(c for v in through for c in followed.get(v, ()) if c != m and c not in through)
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:k]
        rows += [(m, rank, c, f"n{c}", n) for rank, (c, n) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("pairs_per_link", [0, 3, 50])
def test_suggestions_through_celebrities(spark, monkeypatch, pairs_per_link):
    # Made up: members 0 to 4 of each region have many followers and follow many.
    draw = np.random.default_rng(8)
    regions = {i: [1, 2, None][i // 150] for i in range(450)}
    links = [(int(a), int(b)) for a, b in draw.integers(0, 460, (2500, 2))]
    for first in (0, 150, 300):
        for star in range(first, first + 5):
            links += [(int(a), star) for a in draw.integers(first, first + 150, 120)]
            links += [(star, int(b)) for b in draw.integers(first, first + 150, 80)]
    monkeypatch.setattr(graph, "BUSY_PAIRS_PER_LINK", pairs_per_link)
    profiles = spark.createDataFrame([(i, f"n{i}", r) for i, r in regions.items()], "id long, nickname string, region_code int")
    found = graph.follow_suggestions(profiles, spark.createDataFrame(links, "id1 long, id2 long"))
    assert sorted(map(tuple, found.collect())) == plain_suggestions(regions, links)


def test_suggestions_do_not_pair_all_around_a_celebrity(spark, monkeypatch):
    # Made up: 600 members follow member 0, who follows 500 others.
    links, joined, join = [(i, 0) for i in range(1, 601)] + [(0, i) for i in range(601, 1101)], [], graph.skew_split_join

    def counted(*args, **options):
        result = join(*args, **options)
        joined.append(result.count())
        return result
    monkeypatch.setattr(graph, "skew_split_join", counted)
    profiles = spark.createDataFrame([(i, f"n{i}", 1) for i in range(1101)], "id long, nickname string, region_code int")
    found = graph.follow_suggestions(profiles, spark.createDataFrame(links, "id1 long, id2 long"))
    assert sorted(map(tuple, found.collect())) == plain_suggestions(dict.fromkeys(range(1101), 1), links)
    assert sum(joined) < 30 * len(links)


def test_contact_groups(spark, duck, sf_dir):
    pairs = duck.execute(spatial.PAIRS_WITHIN_SQL).fetchall()
    groups = plain_groups(pairs)
    connected = {i for i, in duck.execute("SELECT id FROM people WHERE handshake = 'yes'").fetchall()}
    members = {}
    for person, group in groups.items():
        members.setdefault(group, set()).add(person)
    assert sorted(map(tuple, spatial_plans.contact_groups(spark, sf_dir).collect())) == sorted(
        (p, g, len(members[g]), len(members[g] & connected)) for p, g in groups.items())
