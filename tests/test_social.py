"""Social-network operators: DuckDB cross-checks on the sf0.01 tables and
hand-worked cases on tiny invented inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.operators import skew
from tidepool.operators import social as ops
from tidepool.plans import social as jobs
from tidepool.sources.tables import SCHEMAS

from tests.conftest import assert_same_rows

SQL_CASES = [
    ("activity_sessions", ops.ACTIVITY_SESSIONS_SQL),
    ("hobby_counts", ops.HOBBY_COUNTS_SQL),
    ("top_pages", ops.TOP_PAGES_SQL),
    ("profiles_with_hobby", ops.PROFILES_WITH_HOBBY_SQL),
    ("out_degree", ops.OUT_DEGREE_SQL),
    ("in_degree", ops.IN_DEGREE_SQL),
    ("activity_stats_all", ops.ACTIVITY_STATS_ALL_SQL),
    ("activity_stats_active", ops.ACTIVITY_STATS_ACTIVE_SQL),
    ("above_mean_out_degree", ops.ABOVE_MEAN_OUT_DEGREE_SQL),
    ("at_least_mean_in_degree", ops.AT_LEAST_MEAN_IN_DEGREE_SQL),
    ("inactive_users", ops.INACTIVE_USERS_SQL),
    ("lapsed_users", ops.LAPSED_USERS_SQL),
    ("unreciprocated_sources", ops.UNRECIPROCATED_SOURCES_SQL),
    ("unreciprocated_targets", ops.UNRECIPROCATED_TARGETS_SQL),
    ("user_engagement_summary", ops.USER_ENGAGEMENT_SUMMARY_SQL),
    ("region_follow_matrix", ops.REGION_FOLLOW_MATRIX_SQL),
    ("reciprocal_pairs", ops.RECIPROCAL_PAIRS_SQL),
    ("hobby_engagement", ops.HOBBY_ENGAGEMENT_SQL),
    ("activity_dedup", ops.ACTIVITY_DEDUP_SQL),
    ("page_interaction_rates", ops.PAGE_INTERACTION_RATES_SQL),
    ("hobby_follow_matrix", ops.HOBBY_FOLLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_duckdb(spark, duck, sf_dir, name, sql):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql, ordered=(name == "top_pages"))


def test_approx_distinct_pages_within_bounds(spark, sf_dir):
    approx = jobs.approx_distinct_pages(spark, sf_dir)
    exact = jobs.activity_stats_active(spark, sf_dir)
    rows = approx.join(exact, "id").collect()
    assert len(rows) == exact.count()
    rel = []
    for r in rows:
        err = abs(r["approx_distinct_pages"] - r["distinct_pages"]) / max(r["distinct_pages"], 1)
        rel.append(err)
        assert err <= 0.15
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rel)


def test_approx_top_pages_within_bounds(spark, sf_dir):
    act = spark.read.schema(SCHEMAS["activity"]).parquet(f"{sf_dir}/activity.parquet")
    exact = {r["what_page"]: r["n"] for r in ops.page_counts(act).collect()}
    total = sum(exact.values())
    got = {r["what_page"]: r["n_est"] for r in jobs.approx_top_pages(spark, sf_dir).collect()}
    assert len(got) == 10
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[9]
    for page, c in exact.items():
        if c > kth + 0.002 * total:
            assert page in got


# Made-up members, edges and actions that pin ties, zeros and boundaries.
PROFILES = [(1, "a", "j1", 10, "Photography"), (2, "b", "j2", 10, "Photography "),
            (3, "c", "j3", 10, None), (4, "d", "j4", 20, "photography"),
            (5, "e", "j5", 20, "Photography")]
FOLLOWS = [(1, 1, 2, 5, "x"), (2, 1, 2, 6, "x"), (3, 2, 1, 7, None), (4, 1, 3, 8, "y"),
           (5, 4, 1, 9, "y")]
ACTIVITY = [(1, 1, 2, "viewed", 999910), (2, 1, 2, "viewed", 5), (3, 1, 3, "poked", 7),
            (4, 2, 3, "viewed", 999909), (5, 3, 1, "viewed", 997840),
            (6, 4, 1, "viewed", 997839)]


@pytest.fixture(scope="module")
def tiny(spark):
    return (spark.createDataFrame(PROFILES, SCHEMAS["profiles"]),
            spark.createDataFrame(FOLLOWS, SCHEMAS["follows"]),
            spark.createDataFrame(ACTIVITY, SCHEMAS["activity"]))


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tiny_degrees(tiny):
    profiles, follows, _ = tiny
    assert _pairs(ops.out_degree(profiles, follows), "id", "n") == \
        [(1, 3), (2, 1), (3, 0), (4, 1), (5, 0)]
    assert _pairs(ops.in_degree(profiles, follows), "id", "n") == [(1, 2), (2, 2), (3, 1)]
    assert _pairs(ops.above_mean_out_degree(profiles, follows), "id") == [(1,)]
    assert _pairs(ops.at_least_mean_in_degree(profiles, follows), "id") == [(1,), (2,)]


def test_tiny_mean_equal_passes(spark, tiny):
    profiles, _, _ = tiny
    two = spark.createDataFrame([(1, 1, 2, 1, None), (2, 2, 1, 1, None)], SCHEMAS["follows"])
    assert _pairs(ops.at_least_mean_in_degree(profiles, two), "id") == [(1,), (2,)]


def test_tiny_activity(tiny):
    profiles, _, activity = tiny
    assert _pairs(ops.activity_stats_all(profiles, activity),
                  "id", "total_actions", "distinct_pages") == \
        [(1, 3, 2), (2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 0, 0)]
    assert _pairs(ops.inactive_users(profiles, activity), "id") == [(2,), (3,), (4,), (5,)]
    assert _pairs(ops.lapsed_users(profiles, activity), "id") == [(4,)]
    top = ops.top_pages(activity, profiles, k=2).collect()
    assert [r["id"] for r in top] == [1, 2]


def test_tiny_hobby_exact_match(tiny):
    profiles, _, _ = tiny
    assert _pairs(ops.profiles_with_hobby(profiles), "id") == [(1,), (5,)]
    counts = {r["hobby"]: r["n"] for r in ops.hobby_counts(profiles).collect()}
    assert counts == {"Photography": 2, "Photography ": 1, "photography": 1, None: 1}


def test_tiny_unreciprocated(tiny):
    profiles, follows, _ = tiny
    assert _pairs(ops.unreciprocated_sources(profiles, follows), "id") == [(1,)]
    assert _pairs(ops.unreciprocated_targets(profiles, follows), "id") == [(3,)]


def test_only_edges_within_a_region_are_paired(spark, monkeypatch):
    # Made up: ids 1 and 7 have two profiles or none, 5 has no region, edges come twice or lead back to their start.
    profiles = spark.createDataFrame([(1, "a", 10), (1, "a", 20), (2, "b", 20), (3, "c", 20), (4, "d", 10), (5, "e", None)],
                                     "id long, nickname string, region_code int")
    follows = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 2), (4, 1), (1, 4), (5, 5), (5, 1), (7, 1), (3, 3), (3, 1),
                                     (None, 1), (1, None)], "id1 long, id2 long")
    paired, mutual = [], ops.mutual_counts
    monkeypatch.setattr(ops, "mutual_counts", lambda df, *a: paired.extend(map(tuple, df.collect())) or mutual(df, *a))
    assert _pairs(ops.same_region_unreciprocated_edges(profiles, follows), "id1", "id2") == [(1, 2), (3, 1)]
    assert sorted(paired) == [(1, 2), (1, 2), (2, 3), (3, 1), (3, 2)]
    assert _pairs(ops.unreciprocated_sources(profiles, follows), "id", "nickname") == [(1, "a"), (1, "a"), (3, "c")]
    assert _pairs(ops.unreciprocated_targets(profiles, follows), "id", "nickname") == [(1, "a"), (1, "a"), (2, "b")]


def test_hot_key_branch_matches_plain_join(spark, sf_dir):
    follows = spark.read.schema(SCHEMAS["follows"]).parquet(f"{sf_dir}/follows.parquet")
    profiles = spark.read.schema(SCHEMAS["profiles"]).parquet(f"{sf_dir}/profiles.parquet")
    from tidepool.operators.skew import hot_keys, skew_split_join
    hot = hot_keys(follows, "id2").collect()
    assert 1 <= len(hot) <= 100
    dim = profiles.select(F.col("id").alias("id2"), "region_code")
    split = skew_split_join(follows, dim, "id2", "left")
    plain = follows.join(dim, "id2", "left")
    assert split.count() == plain.count() == follows.count()
    assert sorted(split.select("rel_id", "region_code").collect()) == \
        sorted(plain.select("rel_id", "region_code").collect())


def test_report_written_as_tsv(spark, sf_dir, tmp_path):
    out = str(tmp_path / "hobbies")
    jobs.run_report(spark, "hobby_counts", sf_dir, out)
    jobs.run_report(spark, "hobby_counts", sf_dir, out)
    back = spark.read.option("sep", "\t").csv(out)
    assert back.count() == jobs.hobby_counts(spark, sf_dir).count()


def test_sessions_of_a_very_active_actor(spark):
    """Made-up ticks: one actor has most rows, with pauses at, below and over the gap."""
    pauses = [0, 10, 11, 1, 0, 900, 10, 10, 10] * 60
    ticks = [sum(pauses[: i + 1]) - 700 for i in range(len(pauses))]
    rows = [(1, i % 7 or None, t) for i, t in enumerate(ticks)] + [(2, None, 5), (2, 3, 16), (2, 3, 26)]
    want = []
    for who, page, tick in rows:
        if not want or want[-1][0] != who or tick - want[-1][2] > 10:
            want.append([who, tick, tick, 0, set()])
        want[-1][2], want[-1][3] = tick, want[-1][3] + 1
        want[-1][4] |= {page} - {None}
    got = ops.activity_sessions(spark.createDataFrame(rows, "by_who long, what_page long, action_time long"), gap=10)
    assert sorted(tuple(r) for r in got.collect()) == [(*w[:4], len(w[4])) for w in want]
    assert got.columns == ["by_who", "session_start", "session_end", "actions", "distinct_pages"]


def test_pairs_per_task_stay_bounded(spark, monkeypatch):
    # Made-up follows. However many there are, a task groups a bounded number of them.
    follows = spark.range(20_000).selectExpr("id AS id1", "id * 7 % 20000 AS id2")
    profiles = spark.range(20_000).selectExpr("id", "CAST(id % 3 AS INT) AS region_code")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    pairs = ops.mutual_counts(follows)
    assert pairs.rdd.getNumPartitions() == 40
    assert ops.endpoint_attribute(pairs, profiles, "region_code", 40).rdd.getNumPartitions() == 40
