"""Review analytics: DuckDB cross-checks, parsing edge cases and the CSV export path."""

from __future__ import annotations

import pytest

from tidepool.operators import reviews as ops
from tidepool.plans import reviews as jobs
from tidepool.sources.tables import SCHEMAS

from tests.conftest import assert_same_rows

SQL_CASES = [
    ("load_reviews", ops.LOAD_REVIEWS_SQL),
    ("high_ratings", ops.HIGH_RATINGS_SQL),
    ("length_by_score", ops.LENGTH_BY_SCORE_SQL),
    ("reviewer_profiles", ops.REVIEWER_PROFILES_SQL),
    ("category_preferences", ops.CATEGORY_PREFERENCES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_duckdb(spark, duck, sf_dir, name, sql):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql, ordered=(name == "length_by_score"))


def _review(score, title="t", text="x", price=None):
    return ("b", title, price, "u", "p", "1/1", score, 1, "s", text)


def test_score_parsing(spark):
    rows = [_review("4.0"), _review("4/5"), _review("3.9"), _review("n/a"), _review(""),
            _review(None), _review("5.0", title=None), _review("5.0", text=None),
            _review(" 4.5 "), _review("4d"), _review("4.0", title="", text="")]
    df = spark.createDataFrame(rows, SCHEMAS["reviews"])
    kept = sorted(r["score"] for r in ops.high_ratings(df).collect())
    assert kept == [" 4.5 ", "4.0", "4.0", "4/5"]


def test_price_parsing(spark):
    rows = [_review("4.0", price=p) for p in ["12.50", "unknown", "$12.50", None, " 7 "]]
    df = spark.createDataFrame(rows, SCHEMAS["reviews"])
    got = [r["price_value"] for r in ops.load_reviews(df).collect()]
    assert got == [12.5, None, None, None, 7.0]


def test_export_round_trip(spark, tmp_path):
    # Made-up export with a quoted newline, doubled quotes and a comma in one field.
    text = 'He said ""wow"",\nthen left.'
    csv = tmp_path / "export.csv"
    csv.write_text(
        "Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,"
        "review/summary,review/text\n"
        f'B1,"A, B",9.99,U1,p,1/2,4.0,100,s,"{text}"\n'
        "B2,C,unknown,U2,q,0/0,n/a,200,s,plain\n", encoding="utf-8")
    df = jobs.read_review_export(spark, str(csv))
    rows = df.orderBy("book_id").collect()
    assert len(rows) == 2
    assert rows[0]["review_text"] == 'He said "wow",\nthen left.'
    assert rows[0]["title"] == "A, B" and rows[0]["review_time"] == 100
    assert [r["book_id"] for r in ops.high_ratings(df).collect()] == ["B1"]
