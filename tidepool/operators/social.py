"""Social-network analytics over profiles, follow edges and an activity log.

Inputs (see ``tidepool.sources.tables``):

* ``profiles(id, nickname, job_title, region_code, hobby)``, unique ``id``;
* ``follows(rel_id, id1, id2, rel_time, description)``, ``id1`` follows ``id2``;
* ``activity(action_id, by_who, what_page, action_type, action_time)``.

Every count includes repeated rows. Aggregations run before joins, so joins
see one row per member; where a join key can be hot (``id2`` of a celebrity)
the join goes through :func:`tidepool.operators.skew.skew_split_join`.
Questions that rest on the same intermediate table take it as an optional last
argument, so that a job that asks several of them works it out once.
Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
like the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.skew import enough_partitions, hot_keys, skew_split_join

NOW = 1_000_000
INACTIVE_GAP = 90
LAPSED_GAP = 90 * 24
SESSION_GAP = 90 * 24


# ---------------------------------------------------------------- profiles only

def hobby_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per hobby, compared exactly as stored; null hobby is one group."""
    return profiles.groupBy("hobby").agg(F.count("*").alias("n"))


HOBBY_COUNTS_SQL = "SELECT hobby, count(*) AS n FROM profiles GROUP BY hobby"


def profiles_with_hobby(profiles: DataFrame, hobby: str = "Photography") -> DataFrame:
    """Members whose hobby equals ``hobby`` exactly (case and spaces matter)."""
    return (profiles.where(F.col("hobby") == F.lit(hobby))
            .select("id", "nickname", "job_title"))


PROFILES_WITH_HOBBY_SQL = (
    "SELECT id, nickname, job_title FROM profiles WHERE hobby = 'Photography'")


# ---------------------------------------------------------------- page activity

def page_counts(activity: DataFrame) -> DataFrame:
    """Activity rows per non-null page: ``what_page, n``."""
    return (activity.where(F.col("what_page").isNotNull())
            .groupBy("what_page").agg(F.count("*").alias("n")))


def top_pages(activity: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k most-acted-on pages (count desc, page id asc) with owner details.

    The cut happens before the profile match, so a page without a profile
    uses a slot and yields no row. ``orderBy().limit()`` plans as a bounded
    top-k (TakeOrderedAndProject); the k survivors are broadcast into the
    profile scan, which therefore is never shuffled.
    """
    top = (page_counts(activity)
           .orderBy(F.col("n").desc(), F.col("what_page").asc())
           .limit(k)
           .withColumnRenamed("what_page", "id"))
    return (profiles.select("id", "nickname", "job_title")
            .join(F.broadcast(top), "id", "inner")
            .select("id", "nickname", "job_title", "n")
            .orderBy(F.col("n").desc(), F.col("id").asc()))


TOP_PAGES_SQL = """
WITH c AS (SELECT what_page AS id, count(*) AS n FROM activity
           WHERE what_page IS NOT NULL GROUP BY what_page
           ORDER BY n DESC, id ASC LIMIT 10)
SELECT p.id, p.nickname, p.job_title, c.n FROM c JOIN profiles p ON p.id = c.id
ORDER BY c.n DESC, p.id ASC
"""


# ---------------------------------------------------------------- degrees

def out_degree(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Edges made per member; members who follow nobody get 0, unknown ids kept."""
    counts = (follows.groupBy(F.col("id1").alias("id"))
              .agg(F.count("*").alias("n")))
    return (profiles.select("id", "nickname")
            .join(counts, "id", "full")
            .select("id", "nickname", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


OUT_DEGREE_SQL = """
WITH c AS (SELECT id1 AS id, count(*) AS n FROM follows GROUP BY id1)
SELECT coalesce(p.id, c.id) AS id, p.nickname, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM profiles p FULL OUTER JOIN c ON p.id = c.id
"""


PAGE_COUNTS_SQL = """
SELECT what_page, count(*) AS n FROM activity WHERE what_page IS NOT NULL GROUP BY what_page
"""

LAST_SEEN_SQL = """
SELECT by_who, max(action_time) AS last_action_time, count(*) AS actions
FROM activity GROUP BY by_who
"""

WINDOW_COUNTS_SQL = """
SELECT CAST(floor(action_time / 10000) * 10000 AS BIGINT) AS window_start, action_type,
       count(*) AS n
FROM activity GROUP BY 1, 2
"""


def in_degree_counts(follows: DataFrame) -> DataFrame:
    """Edges received per followed id: ``id, n`` (profiles not needed)."""
    return follows.groupBy(F.col("id2").alias("id")).agg(F.count("*").alias("n"))


def in_degree(profiles: DataFrame, follows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Edges received per followed member that has a profile; no zero rows."""
    return ((in_degree_counts(follows) if counts is None else counts)
            .join(profiles.select("id", "nickname"), "id", "inner")
            .select("id", "nickname", "n"))


IN_DEGREE_COUNTS_SQL = "SELECT id2 AS id, count(*) AS n FROM follows GROUP BY id2"

IN_DEGREE_SQL = """
SELECT p.id, p.nickname, c.n
FROM (SELECT id2 AS id, count(*) AS n FROM follows GROUP BY id2) c
JOIN profiles p ON p.id = c.id
"""


def above_mean_out_degree(profiles: DataFrame, follows: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Out-degree rows strictly above the mean degree, zero-degree members included.

    The mean is an uncorrelated scalar subquery: evaluated once, then
    inlined into the filter, with no join.
    """
    deg = out_degree(profiles, follows) if degrees is None else degrees
    mean = deg.select(F.avg("n")).scalar()
    return deg.where(F.col("n") > mean)


ABOVE_MEAN_OUT_DEGREE_SQL = f"""
WITH d AS ({OUT_DEGREE_SQL})
SELECT id, nickname, n FROM d WHERE n > (SELECT avg(n) FROM d)
"""


def at_least_mean_in_degree(profiles: DataFrame, follows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Followed members whose count is at least the mean over all followed ids.

    The mean covers every distinct ``id2``, with or without a profile, and is
    taken before the profile join.
    """
    counts = in_degree_counts(follows) if counts is None else counts
    mean = counts.select(F.avg("n")).scalar()
    return (counts.where(F.col("n") >= mean)
            .join(profiles.select("id", "nickname"), "id", "inner")
            .select("id", "nickname", "n"))


AT_LEAST_MEAN_IN_DEGREE_SQL = """
WITH c AS (SELECT id2 AS id, count(*) AS n FROM follows GROUP BY id2)
SELECT p.id, p.nickname, c.n FROM c JOIN profiles p ON p.id = c.id
WHERE c.n >= (SELECT avg(n) FROM c)
"""


# ---------------------------------------------------------------- activity per member

def _actor_stats(activity: DataFrame) -> DataFrame:
    # One grouping, two aggregates; Spark plans the distinct count as a
    # two-level aggregate over (by_who, what_page), partially combined map-side.
    return (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.count("*").alias("total_actions"),
                 F.countDistinct("what_page").alias("distinct_pages")))


def activity_stats_active(activity: DataFrame) -> DataFrame:
    """Actions and exact distinct pages per member who acted."""
    return _actor_stats(activity)


ACTIVITY_STATS_ACTIVE_SQL = """
SELECT by_who AS id, count(*) AS total_actions, count(DISTINCT what_page) AS distinct_pages
FROM activity GROUP BY by_who
"""


def activity_stats_all(profiles: DataFrame, activity: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """As :func:`activity_stats_active`, plus (0, 0) rows for idle profiles."""
    stats = _actor_stats(activity) if stats is None else stats
    return (profiles.select("id").join(stats, "id", "full")
            .select("id",
                    F.coalesce("total_actions", F.lit(0)).cast("bigint").alias("total_actions"),
                    F.coalesce("distinct_pages", F.lit(0)).cast("bigint").alias("distinct_pages")))


ACTIVITY_STATS_ALL_SQL = f"""
WITH s AS ({ACTIVITY_STATS_ACTIVE_SQL})
SELECT coalesce(p.id, s.id) AS id,
       CAST(coalesce(s.total_actions, 0) AS BIGINT) AS total_actions,
       CAST(coalesce(s.distinct_pages, 0) AS BIGINT) AS distinct_pages
FROM profiles p FULL OUTER JOIN s ON p.id = s.id
"""


def last_action(activity: DataFrame) -> DataFrame:
    """Latest action tick per actor: ``id, last_action_time``."""
    return (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.max("action_time").alias("last_action_time")))


def inactive_users(profiles: DataFrame, activity: DataFrame, now: int = NOW,
                   gap: int = INACTIVE_GAP, latest: DataFrame | None = None) -> DataFrame:
    """Profiles whose last action is more than ``gap`` before ``now``; never-active included."""
    last = F.coalesce(F.col("last_action_time"), F.lit(0))
    return (profiles.select("id", "nickname")
            .join(last_action(activity) if latest is None else latest, "id", "left")
            .where(F.lit(now) - last > gap)
            .select("id", "nickname"))


INACTIVE_USERS_SQL = """
SELECT p.id, p.nickname FROM profiles p
LEFT JOIN (SELECT by_who, max(action_time) AS t FROM activity GROUP BY by_who) a
  ON p.id = a.by_who
WHERE 1000000 - coalesce(a.t, 0) > 90
"""


def lapsed_users(profiles: DataFrame, activity: DataFrame, now: int = NOW,
                 gap: int = LAPSED_GAP, latest: DataFrame | None = None) -> DataFrame:
    """Profiles that acted, but not within the last ``gap`` ticks."""
    return ((last_action(activity) if latest is None else latest)
            .where(F.lit(now) - F.col("last_action_time") > gap)
            .join(profiles.select("id", "nickname"), "id", "inner")
            .select("id", "nickname"))


LAPSED_USERS_SQL = """
SELECT p.id, p.nickname FROM profiles p
JOIN (SELECT by_who, max(action_time) AS t FROM activity GROUP BY by_who) a
  ON p.id = a.by_who
WHERE 1000000 - a.t > 2160
"""


# ---------------------------------------------------------------- reciprocity

def mutual_counts(follows: DataFrame, partitions: int | None = None) -> DataFrame:
    """``id_a, id_b, n_ab, n_ba``: rows each way per unordered pair, ``id_a <= id_b``.

    One grouping brings both directions of a pair together, so reciprocity needs
    no join of the pairs with themselves. It is keyed by the pair, so a
    celebrity's edges spread over many tasks. A self-follow counts in ``n_ab``.
    The pairs lie in ``partitions`` tasks, by default as many as their rows need.
    """
    return (follows.where(F.col("id1").isNotNull() & F.col("id2").isNotNull())
            .select(F.least("id1", "id2").alias("id_a"), F.greatest("id1", "id2").alias("id_b"),
                    (F.col("id1") <= F.col("id2")).alias("forward"))
            .repartition(partitions or enough_partitions(follows), "id_a", "id_b")
            .groupBy("id_a", "id_b")
            .agg(F.count_if("forward").alias("n_ab"), F.count_if(~F.col("forward")).alias("n_ba")))


def endpoint_attribute(pairs: DataFrame, profiles: DataFrame, column: str, partitions: int) -> DataFrame:
    """Add ``v_a, v_b``, a profile attribute of both ends, to pairs where both are set.

    The pairs meet the profiles once by each end, in skew-aware joins of ``partitions``
    tasks (a celebrity appears in many pairs). Of a repeated profile id the largest
    value counts.
    """
    values = (profiles.where(F.col(column).isNotNull()).repartition(partitions, "id")
              .groupBy("id").agg(F.max(column).alias("v")))
    joined = pairs
    for end in ("a", "b"):
        joined = skew_split_join(joined, values.select(F.col("id").alias(f"id_{end}"), F.col("v").alias(f"v_{end}")),
                                 f"id_{end}", partitions=partitions, hot=hot_keys(pairs, f"id_{end}"))
    return joined.select(*pairs.columns, "v_a", "v_b")


def same_region_unreciprocated_edges(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct edges ``(id1, id2)`` within one region that have no reverse edge.

    The reverse of an edge within a region lies there too, so the other edges are
    left out before both directions of a pair are brought together.
    """
    partitions = enough_partitions(follows)
    edges = (follows.where(F.col("id1") != F.col("id2"))
             .select(F.col("id1").alias("id_a"), F.col("id2").alias("id_b")))
    within = (endpoint_attribute(edges, profiles, "region_code", partitions).where(F.col("v_a") == F.col("v_b"))
              .select(F.col("id_a").alias("id1"), F.col("id_b").alias("id2")))
    forward = F.col("n_ab") > 0
    return (mutual_counts(within, partitions).where((F.col("n_ab") == 0) | (F.col("n_ba") == 0))
            .select(F.when(forward, F.col("id_a")).otherwise(F.col("id_b")).alias("id1"),
                    F.when(forward, F.col("id_b")).otherwise(F.col("id_a")).alias("id2")))


def unreciprocated_sources(profiles: DataFrame, follows: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Each follower with a same-region, unreciprocated edge, once."""
    edges = same_region_unreciprocated_edges(profiles, follows) if edges is None else edges
    ids = edges.select(F.col("id1").alias("id")).distinct()
    return profiles.select("id", "nickname").join(ids, "id", "left_semi")


_UNRECIPROCATED_EDGES_SQL = """
WITH pr AS (SELECT id, region_code FROM profiles WHERE region_code IS NOT NULL),
e AS (SELECT DISTINCT f.id1, f.id2 FROM follows f
      JOIN pr a ON a.id = f.id1 JOIN pr b ON b.id = f.id2
      WHERE f.id1 <> f.id2 AND a.region_code = b.region_code),
q AS (SELECT e.id1, e.id2 FROM e
      WHERE NOT EXISTS (SELECT 1 FROM follows r WHERE r.id1 = e.id2 AND r.id2 = e.id1))
"""

UNRECIPROCATED_SOURCES_SQL = _UNRECIPROCATED_EDGES_SQL + """
SELECT id, nickname FROM profiles WHERE id IN (SELECT id1 FROM q)
"""


def unreciprocated_targets(profiles: DataFrame, follows: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Each followed member of a same-region, unreciprocated edge, once."""
    edges = same_region_unreciprocated_edges(profiles, follows) if edges is None else edges
    ids = edges.select(F.col("id2").alias("id")).distinct()
    return profiles.select("id", "nickname").join(ids, "id", "left_semi")


UNRECIPROCATED_TARGETS_SQL = _UNRECIPROCATED_EDGES_SQL + """
SELECT id, nickname FROM profiles WHERE id IN (SELECT id2 FROM q)
"""


def reciprocal_pairs(follows: DataFrame) -> DataFrame:
    """Unordered pairs a < b that follow each other, with the row count each way."""
    return mutual_counts(follows).where(
        (F.col("id_a") < F.col("id_b")) & (F.col("n_ab") > 0) & (F.col("n_ba") > 0))


RECIPROCAL_PAIRS_SQL = """
WITH pc AS (SELECT id1, id2, count(*) AS c FROM follows WHERE id1 <> id2 GROUP BY id1, id2)
SELECT a.id1 AS id_a, a.id2 AS id_b, a.c AS n_ab, b.c AS n_ba
FROM pc a JOIN pc b ON a.id1 = b.id2 AND a.id2 = b.id1
WHERE a.id1 < a.id2
"""


def follow_matrix(profiles: DataFrame, follows: DataFrame, column: str,
                  source: str, target: str) -> DataFrame:
    """Edges by a profile attribute of both ends, and how many are reciprocated.

    A self-follow is its own reverse, so it counts as reciprocated.
    """
    partitions = enough_partitions(follows)
    pairs = endpoint_attribute(mutual_counts(follows, partitions), profiles, column, partitions)
    edges = pairs.select(F.explode(F.array(
        F.struct(F.col("v_a").alias(source), F.col("v_b").alias(target), F.col("n_ab").alias("n"),
                 ((F.col("n_ba") > 0) | (F.col("id_a") == F.col("id_b"))).alias("mutual")),
        F.struct(F.col("v_b").alias(source), F.col("v_a").alias(target), F.col("n_ba").alias("n"),
                 (F.col("n_ab") > 0).alias("mutual")))).alias("e")).select("e.*").where(F.col("n") > 0)
    return (edges.groupBy(source, target)
            .agg(F.sum("n").alias("n"),
                 F.sum(F.when(F.col("mutual"), F.col("n")).otherwise(F.lit(0))).alias("reciprocated")))


def region_follow_matrix(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Edges by (follower region, followed region), and how many are reciprocated."""
    return follow_matrix(profiles, follows, "region_code", "source_region", "target_region")


REGION_FOLLOW_MATRIX_SQL = """
WITH pc AS (SELECT id1, id2, count(*) AS c FROM follows GROUP BY id1, id2),
fl AS (SELECT pc.*, EXISTS (SELECT 1 FROM pc r WHERE r.id1 = pc.id2 AND r.id2 = pc.id1) AS rev
       FROM pc)
SELECT a.region_code AS source_region, b.region_code AS target_region,
       CAST(sum(c) AS BIGINT) AS n,
       CAST(sum(CASE WHEN rev THEN c ELSE 0 END) AS BIGINT) AS reciprocated
FROM fl JOIN profiles a ON a.id = fl.id1 JOIN profiles b ON b.id = fl.id2
WHERE a.region_code IS NOT NULL AND b.region_code IS NOT NULL
GROUP BY a.region_code, b.region_code
"""


# ---------------------------------------------------------------- combined views

def degree_counts(follows: DataFrame) -> DataFrame:
    """Out- and in-degree per id in one shuffle: each edge contributes to both ends."""
    ends = follows.select(F.explode(F.array(
        F.struct(F.col("id1").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("id2").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("e")).select("e.*")
    return (ends.groupBy("id")
            .agg(F.sum("o").cast("bigint").alias("out_degree"),
                 F.sum("i").cast("bigint").alias("in_degree")))


def user_engagement_summary(profiles: DataFrame, follows: DataFrame, activity: DataFrame,
                            now: int = NOW, gap: int = INACTIVE_GAP) -> DataFrame:
    """One row per profile: degrees, activity totals, last action and an inactivity flag."""
    acts = (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.count("*").alias("total_actions"),
                 F.countDistinct("what_page").alias("distinct_pages"),
                 F.max("action_time").alias("last_action_time")))
    zero = F.lit(0)
    joined = (profiles.select("id", "nickname")
              .join(degree_counts(follows), "id", "left")
              .join(acts, "id", "left"))
    return joined.select(
        "id", "nickname",
        F.coalesce("out_degree", zero).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", zero).cast("bigint").alias("in_degree"),
        F.coalesce("total_actions", zero).cast("bigint").alias("total_actions"),
        F.coalesce("distinct_pages", zero).cast("bigint").alias("distinct_pages"),
        F.col("last_action_time"),
        ((F.lit(now) - F.coalesce("last_action_time", zero)) > gap).alias("inactive"))


USER_ENGAGEMENT_SUMMARY_SQL = """
WITH o AS (SELECT id1 AS id, count(*) AS n FROM follows GROUP BY id1),
i AS (SELECT id2 AS id, count(*) AS n FROM follows GROUP BY id2),
a AS (SELECT by_who AS id, count(*) AS t, count(DISTINCT what_page) AS d,
             max(action_time) AS last FROM activity GROUP BY by_who)
SELECT p.id, p.nickname,
       CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(a.t, 0) AS BIGINT) AS total_actions,
       CAST(coalesce(a.d, 0) AS BIGINT) AS distinct_pages,
       a.last AS last_action_time,
       1000000 - coalesce(a.last, 0) > 90 AS inactive
FROM profiles p LEFT JOIN o ON o.id = p.id LEFT JOIN i ON i.id = p.id
LEFT JOIN a ON a.id = p.id
"""


def hobby_engagement(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """Members, their actions and actions per member, by hobby."""
    acts = (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.count("*").alias("actions")))
    return (profiles.select("id", "hobby").join(acts, "id", "left")
            .groupBy("hobby")
            .agg(F.count("*").alias("members"),
                 F.coalesce(F.sum("actions"), F.lit(0)).cast("bigint").alias("actions"))
            .withColumn("avg_actions", F.col("actions").cast("double") / F.col("members")))


HOBBY_ENGAGEMENT_SQL = """
SELECT p.hobby, count(*) AS members, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS actions,
       CAST(coalesce(sum(a.n), 0) AS DOUBLE) / count(*) AS avg_actions
FROM profiles p LEFT JOIN (SELECT by_who, count(*) AS n FROM activity GROUP BY by_who) a
  ON a.by_who = p.id
GROUP BY p.hobby
"""


# ---------------------------------------------------------------- approximate and cleanup

def approx_distinct_pages(activity: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact action counts and HyperLogLog distinct-page estimates per actor.

    Avoids the (actor, page) shuffle of an exact distinct count. Each actor's
    pages go into an Apache DataSketches HLL sketch, which stores the hashes
    exactly while they are few and switches to ``2^lg_config_k`` registers
    beyond that, so memory per actor stays bounded (relative error about
    ``1.04 / sqrt(2^lg_config_k)``, 1.6% at the default).
    """
    return (activity.groupBy(F.col("by_who").alias("id"))
            .agg(F.count("*").alias("total_actions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("what_page", lg_config_k))
                 .cast("bigint").alias("approx_distinct_pages")))


def approx_top_pages(activity: DataFrame, k: int = 10,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """Estimated k most-acted-on pages from a frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` counters and the
    sketches are merged; memory does not grow with the number of pages. The
    count error is at most about ``3.5 / max_items_tracked`` of the row count.
    """
    top = (activity.where(F.col("what_page").isNotNull())
           .agg(F.expr(f"approx_top_k(what_page, {int(k)}, {int(max_items_tracked)})")
                .alias("top")))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").cast("bigint").alias("what_page"),
                    F.col("t.count").cast("bigint").alias("n_est")))


def activity_dedup(activity: DataFrame) -> DataFrame:
    """One row per distinct full activity row (nulls compare equal)."""
    return activity.dropDuplicates()


ACTIVITY_DEDUP_SQL = "SELECT DISTINCT * FROM activity"


def page_interaction_rates(activity: DataFrame) -> DataFrame:
    """Per page: views, notes, pokes, distinct actors and notes or pokes per view.

    One partial aggregate over the log (a hot page collapses map-side); the
    distinct-actor count plans as a two-level aggregate over (page, actor).
    Rates are NULL for a page with no views.
    """
    t = F.col("action_type")
    agg = (activity.where(F.col("what_page").isNotNull())
           .groupBy("what_page")
           .agg(F.count(F.when(t == "viewed", 1)).alias("views"),
                F.count(F.when(t == "left a note", 1)).alias("notes"),
                F.count(F.when(t == "poked", 1)).alias("pokes"),
                F.countDistinct("by_who").alias("actors")))
    return agg.select("*",
                      F.try_divide(F.col("notes").cast("double"), F.col("views")).alias("note_rate"),
                      F.try_divide(F.col("pokes").cast("double"), F.col("views")).alias("poke_rate"))


PAGE_INTERACTION_RATES_SQL = """
SELECT what_page,
       count(CASE WHEN action_type = 'viewed' THEN 1 END) AS views,
       count(CASE WHEN action_type = 'left a note' THEN 1 END) AS notes,
       count(CASE WHEN action_type = 'poked' THEN 1 END) AS pokes,
       count(DISTINCT by_who) AS actors,
       CAST(count(CASE WHEN action_type = 'left a note' THEN 1 END) AS DOUBLE)
         / nullif(count(CASE WHEN action_type = 'viewed' THEN 1 END), 0) AS note_rate,
       CAST(count(CASE WHEN action_type = 'poked' THEN 1 END) AS DOUBLE)
         / nullif(count(CASE WHEN action_type = 'viewed' THEN 1 END), 0) AS poke_rate
FROM activity WHERE what_page IS NOT NULL GROUP BY what_page
"""


def hobby_follow_matrix(profiles: DataFrame, follows: DataFrame) -> DataFrame:
    """Follow edges by (follower hobby, followed hobby), with reciprocated edges.

    Hobbies compare exactly as stored; edges with a missing profile or hobby
    at either end are left out.
    """
    return follow_matrix(profiles, follows, "hobby", "source_hobby", "target_hobby")


HOBBY_FOLLOW_MATRIX_SQL = """
WITH pc AS (SELECT id1, id2, count(*) AS c FROM follows GROUP BY id1, id2),
fl AS (SELECT pc.*, EXISTS (SELECT 1 FROM pc r WHERE r.id1 = pc.id2 AND r.id2 = pc.id1) AS rev
       FROM pc)
SELECT a.hobby AS source_hobby, b.hobby AS target_hobby,
       CAST(sum(c) AS BIGINT) AS n,
       CAST(sum(CASE WHEN rev THEN c ELSE 0 END) AS BIGINT) AS reciprocated
FROM fl JOIN profiles a ON a.id = fl.id1 JOIN profiles b ON b.id = fl.id2
WHERE a.hobby IS NOT NULL AND b.hobby IS NOT NULL
GROUP BY a.hobby, b.hobby
"""


# ---------------------------------------------------------------- sessions

def activity_sessions(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions per actor; a pause of more than ``gap`` ticks starts a new one.

    Sessions depend on the distinct ticks of an actor only, and these are sorted
    within spans of time, so a very active actor is spread over many tasks. What
    a span needs from earlier ones, the last tick and the session still open,
    comes from one row per actor and span.
    """
    key = ["by_who", "span"]
    within = Window.partitionBy(*key).orderBy("action_time")
    across = Window.partitionBy("by_who").orderBy("span")
    ticks = (activity.select("by_who", "action_time").distinct()
             .withColumn("span", F.floor(F.col("action_time") / F.lit(32 * gap))))
    before = (ticks.groupBy(*key).agg(F.max("action_time").alias("last"))
              .select(*key, F.lag("last").over(across).alias("before")))
    pause = F.col("action_time") - F.coalesce(F.lag("action_time").over(within), "before")
    starts = ticks.join(before, key).withColumn(
        "start", F.when(pause.isNull() | (pause > gap), F.col("action_time")))
    still_open = (starts.groupBy(*key).agg(F.max("start").alias("latest"))
                  .select(*key, F.max("latest").over(across.rowsBetween(Window.unboundedPreceding, -1))
                          .alias("open")))
    placed = starts.join(still_open, key).select(
        "by_who", "action_time", F.coalesce(F.max("start").over(within), "open").alias("session_start"))
    rows = activity.groupBy("by_who", "action_time", "what_page").agg(F.count("*").alias("n"))
    return (rows.join(placed, ["by_who", "action_time"]).groupBy("by_who", "session_start")
            .agg(F.max("action_time").alias("session_end"), F.sum("n").alias("actions"),
                 F.countDistinct("what_page").alias("distinct_pages")))


ACTIVITY_SESSIONS_SQL = """
WITH f AS (SELECT *, CASE WHEN action_time - lag(action_time) OVER w <= 2160 THEN 0 ELSE 1 END AS opens
           FROM activity WINDOW w AS (PARTITION BY by_who ORDER BY action_time)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY by_who ORDER BY action_time) AS session FROM f)
SELECT by_who, min(action_time) AS session_start, max(action_time) AS session_end,
       count(*) AS actions, count(DISTINCT what_page) AS distinct_pages
FROM s GROUP BY by_who, session
"""
