"""Engagement of followers and news feeds, against SQL and on small made-up tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import assert_same_rows
from tidepool.operators import feeds, skew
from tidepool.plans import social

QUERIES = [("follow_engagement", feeds.FOLLOW_ENGAGEMENT_SQL), ("member_feed", feeds.MEMBER_FEED_SQL)]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_real_tables(spark, duck, sf_dir, name, sql):
    assert_same_rows(getattr(social, name)(spark, sf_dir), duck, sql)


def small_tables(spark):
    # Made-up members: 1 follows everyone, 9 is followed by all, ticks repeat and are missing.
    follows = [(i, 1, b, None if b % 5 == 0 else b * 3, "d") for i, b in enumerate(range(1, 60))]
    follows += [(100 + a, a, 9, a, None) for a in range(10, 60)] + [(200, 2, 3, None, "d"), (201, 2, 3, 7, "d"), (201, 2, 3, 7, "d")]
    activity = [(a, by, 9 if a % 3 else by % 7, None if a % 4 == 0 else "viewed", a % 40)
                for by in range(1, 60) for a in range(by % 30)]
    activity += activity[:50] + [(5, 9, None, None, 39), (5, 9, 3, None, 39), (5, 9, 3, "poked", 39), (1, 2, 3, "viewed", 7)]
    return (spark.createDataFrame(follows, "rel_id long, id1 long, id2 long, rel_time long, description string"),
            spark.createDataFrame(activity, "action_id long, by_who long, what_page long, action_type string, action_time long"))


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("rows", ["all", "no follows", "no activity"])
def test_small_tables(spark, name, sql, rows):
    follows, activity = small_tables(spark)
    follows = follows.where(f"{rows != 'no follows'}")
    activity = activity.where(f"{rows != 'no activity'}")
    con = duckdb.connect()
    con.register("follows", follows.toArrow())
    con.register("activity", activity.toArrow())
    assert_same_rows(getattr(feeds, name)(follows, activity), con, sql)


def test_full_feeds_get_no_older_actions(spark, monkeypatch):
    # Made up: member 1 follows 40 others with one last action each, member 2 follows only three of them.
    follows = spark.createDataFrame([(1, b) for b in range(100, 140)] + [(2, b) for b in range(100, 103)], "id1 long, id2 long")
    activity = spark.createDataFrame([(t, b, 5, "viewed", b * 10 - t) for b in range(100, 140) for t in range(30)],
                                     "action_id long, by_who long, what_page long, action_type string, action_time long")
    tables, write = {}, feeds.stored
    monkeypatch.setattr(feeds, "stored", lambda df, purpose: tables.setdefault(purpose, write(df, purpose)))
    assert feeds.member_feed(follows, activity).groupBy("id").count().where("count = 20").count() == 2
    oldest = tables["feed_sources"].select("id", "oldest").distinct().collect()
    assert sorted(map(tuple, oldest)) == [(1, 1200), (2, None)]


def test_feed_tasks_stay_bounded(spark, monkeypatch):
    # Made up: however many actions may come into the feeds, a task sorts a bounded number, and none before they are dealt.
    follows = spark.range(3000).selectExpr("id % 100 AS id1", "id * 7 % 300 AS id2")
    activity = spark.range(3000).selectExpr("id AS action_id", "id % 300 AS by_who", "id % 9 AS what_page", "'viewed' AS action_type",
                                            "id AS action_time")
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    feed = feeds.member_feed(follows, activity)
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan[plan.index("REPARTITION_BY_NUM"):]
    assert feed.rdd.getNumPartitions() > 25
