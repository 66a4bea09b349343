"""Proximity joins against DuckDB and against a brute-force pair scan."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.operators import spatial as ops
from tidepool.plans import spatial as jobs
from tidepool.sources.tables import SCHEMAS

from tests.conftest import assert_same_rows

SQL_CASES = [
    ("pairs_within", ops.PAIRS_WITHIN_SQL),
    ("people_near_any", ops.PEOPLE_NEAR_ANY_SQL),
    ("neighbor_counts", ops.NEIGHBOR_COUNTS_SQL),
    ("contact_list", ops.CONTACT_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_duckdb(spark, duck, sf_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql)


def _people(spark, pts):
    # Made-up people: (id, x, y, flagged).
    rows = [(i, f"n{i}", 30, None, x, y, "yes" if flag else "no") for i, x, y, flag in pts]
    return spark.createDataFrame(rows, SCHEMAS["people"])


def _brute(pts, r):
    out = set()
    for (i, x1, y1, _), (j, x2, y2, f2) in itertools.product(pts, pts):
        d2 = (x1 - x2) ** 2 + (y1 - y2) ** 2
        if f2 and 0 < d2 < r * r:
            out.add((i, j))
    return out


def test_worked_case(spark):
    pts = [(0, 5, 5, True), (1, 6, 5, False), (2, 4, 5, False), (3, 11, 5, False),
           (4, 5, 5, False), (5, 100, 100, True)]
    df = _people(spark, pts)
    assert {tuple(r) for r in ops.pairs_within(df).collect()} == {(1, 0), (2, 0)}
    assert sorted(r[0] for r in ops.people_near_any(df).collect()) == [1, 2]
    assert [tuple(r) for r in ops.neighbor_counts(df).collect()] == [(0, 2)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20), st.booleans()),
                min_size=1, max_size=40),
       st.sampled_from([1, 2.5, 6]))
def test_equals_brute_force(spark, raw, radius):
    pts = [(i, x, y, f) for i, (x, y, f) in enumerate(raw)]
    df = _people(spark, pts)
    got = {tuple(r) for r in ops.pairs_within(df, radius=radius).collect()}
    assert got == _brute(pts, radius)
    near = {r[0] for r in ops.people_near_any(df, radius=radius).collect()}
    assert near == {i for i, _ in _brute(pts, radius)}


def test_crowded_cell_is_split(spark):
    # Made-up crowd: most people share a few cells, so those cells are hot.
    pts = [(i, 3 + i % 4, 3 + (i // 4) % 4, i % 5 == 0) for i in range(300)]
    pts += [(1000 + i, 50 * i, 7, True) for i in range(20)]
    df = _people(spark, pts)
    got = sorted(tuple(r) for r in ops.pairs_within(df).collect())
    assert got == sorted(_brute(pts, 6))
