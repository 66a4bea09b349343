"""What follows bring: engagement of a member's followers, and a member's news feed.

Both join follow pairs to the activity log. Members with very many followers, and
actors with very many actions, are split over tasks by
:func:`tidepool.operators.skew.skew_split_join`. Each ``*_SQL`` constant states the
same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.skew import enough_partitions, skew_split_join, skew_split_step
from tidepool.session import stored

FEED_LENGTH = 20


def follow_engagement(follows: DataFrame, activity: DataFrame) -> DataFrame:
    """Per followed member: followers, how many act on the member's page, and how often.

    ``actions_before`` and ``actions_after`` split the followers' actions at the first
    tick of each follow; actions of a follow without any tick count in neither. Actions
    are totalled per pair before they meet in the member, so a celebrity costs one row
    per task.
    """
    pairs = (follows.where("id1 != id2").groupBy("id1", "id2")
             .agg(F.min("rel_time").alias("begin")))
    actions = activity.select(F.col("by_who").alias("id1"), F.col("what_page").alias("id2"), "action_time")
    acting = (skew_split_join(actions, pairs, ["id1", "id2"]).groupBy("id1", "id2")
              .agg(F.count_if(F.col("action_time") < F.col("begin")).alias("before"),
                   F.count_if(F.col("action_time") >= F.col("begin")).alias("after")))
    counted = pairs.select("id2", F.lit(1).alias("follower"), *[F.lit(0).alias(c) for c in ("active", "before", "after")]) \
        .unionByName(acting.select("id2", F.lit(0).alias("follower"), F.lit(1).alias("active"), "before", "after"))
    return counted.groupBy(F.col("id2").alias("id")).agg(
        F.sum("follower").alias("followers"), F.sum("active").alias("active_followers"),
        F.sum("before").alias("actions_before"), F.sum("after").alias("actions_after"))


FOLLOW_ENGAGEMENT_SQL = """
WITH p AS (SELECT id1, id2, min(rel_time) AS begin FROM follows WHERE id1 <> id2 GROUP BY ALL),
e AS (SELECT p.id1, p.id2, count(a.by_who) AS n, count(CASE WHEN action_time < begin THEN 1 END) AS before,
             count(CASE WHEN action_time >= begin THEN 1 END) AS after
      FROM p LEFT JOIN activity a ON a.by_who = p.id1 AND a.what_page = p.id2 GROUP BY ALL)
SELECT id2 AS id, count(*) AS followers, count(CASE WHEN n > 0 THEN 1 END) AS active_followers,
       CAST(sum(before) AS BIGINT) AS actions_before, CAST(sum(after) AS BIGINT) AS actions_after
FROM e GROUP BY id2
"""


def _newest_first() -> list[Column]:
    return [F.desc("action_time"), *map(F.asc, ("action_id", "by_who", "what_page", "action_type"))]


def member_feed(follows: DataFrame, activity: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """``id, rank`` and the action: the ``k`` latest distinct actions of those a member follows.

    Equal ticks are ordered by the other columns, nulls first. A feed draws on the ``k``
    followed members with the latest last actions only, and of the j-th of them on the
    ``k + 1 - j`` latest. So follow pairs first meet one action per actor, and only the
    pairs that can still matter meet the others. Where ``k`` members are left, their last
    actions fill a feed, so nothing older than the oldest of these is sent to it.
    """
    columns = ["action_id", "by_who", "what_page", "action_type", "action_time"]
    in_log = Window.partitionBy("by_who").orderBy(*_newest_first())
    member = Window.partitionBy("id")

    def latest_actions(log: DataFrame) -> DataFrame:
        return (log.distinct().withColumn("place", F.row_number().over(in_log)).where(F.col("place") <= k)
                .groupBy("by_who").agg(F.sort_array(F.collect_list(F.struct(
                    "place", *[c for c in columns if c != "by_who"]))).alias("actions")))

    def feed_sources(followed: DataFrame) -> DataFrame:
        # Last actions of different members never tie beyond the member, so the order needs no other columns.
        latest_first = member.orderBy(F.desc("action_time"), "action_id", "by_who")
        return (followed.distinct().withColumn("source", F.row_number().over(latest_first)).where(F.col("source") <= k)
                .withColumn("oldest", F.when(F.count("*").over(member) == k, F.min("action_time").over(member)))
                .select("id", "by_who", "source", "oldest"))

    actors = stored(skew_split_step(activity.select(columns), "by_who", latest_actions, enough_partitions(activity)),
                    "latest_actions")
    partitions = enough_partitions(follows)
    pairs = follows.where("id1 != id2").select(F.col("id1").alias("id"), F.col("id2").alias("by_who"))
    last = actors.select("by_who", F.col("actions")[0]["action_time"].alias("action_time"),
                         F.col("actions")[0]["action_id"].alias("action_id"))
    followed = skew_split_join(pairs, last, "by_who", partitions=partitions)
    sources = stored(skew_split_step(followed, "id", feed_sources, partitions, pairs), "feed_sources")

    recent = F.filter(F.slice("actions", F.lit(1), k + 1 - F.col("source")),
                      lambda a: F.col("oldest").isNull() | (a["action_time"] >= F.col("oldest")))
    actions = (skew_split_join(sources, actors, "by_who", partitions=partitions)
               .select("id", "by_who", F.explode(recent).alias("action")).select("id", "by_who", "action.*"))
    # Dealt by member first, or Spark would sort the actions before the shuffle too, to cut feeds that are short already.
    return (actions.repartition(enough_partitions(sources, F.sum(k + 1 - F.col("source"))), "id")
            .withColumn("rank", F.row_number().over(member.orderBy(*_newest_first())))
            .where(F.col("rank") <= k).select("id", "rank", *columns))


MEMBER_FEED_SQL = """
WITH l AS (SELECT DISTINCT id1 AS id, id2 FROM follows WHERE id1 <> id2),
r AS (SELECT l.id, CAST(row_number() OVER (PARTITION BY l.id ORDER BY action_time DESC, action_id, by_who,
             what_page NULLS FIRST, action_type NULLS FIRST) AS INTEGER) AS rank,
             action_id, by_who, what_page, action_type, action_time
      FROM l JOIN (SELECT DISTINCT * FROM activity) ON by_who = id2)
SELECT * FROM r WHERE rank <= 20
"""
