"""Questions about whole graphs: connected groups, influence and suggestions.

Every step is a join or an aggregate over the links. Members with very many links are
split over tasks, and totals per member are combined before they are shuffled. Rounds
are cut by tables written under the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.skew import ROWS_PER_TASK, enough_partitions, hot_keys, skew_split_join
from tidepool.operators.social import endpoint_attribute, mutual_counts
from tidepool.session import stored

DAMPING = 0.85
# Earlier rounds that a round of the influence may draw on.
MIXED_ROUNDS = 5
# Members whose followers are not paired with those they follow: that many pairs per link, and so many a region.
# Each subset of them has a ranking of its own, so their number stays small.
BUSY_PAIRS_PER_LINK = 50
BUSY_PER_REGION = 3


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node can reach.

    ``links`` has two columns of node numbers, in any direction and order. In turn,
    every node hangs its larger neighbours and then its smaller ones on the smallest
    node it knows, so paths of any length shrink within few rounds. Loops are ignored.
    """
    a, b = links.columns
    down = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "components")
    before = None
    while True:
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            return down.select("node", F.col("to").alias("component")).unionByName(
                down.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = state
        both = down.unionByName(down.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = skew_split_join(both.where("to > node"), least, "node").select(
            F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = skew_split_join(larger, least, "node").where("to > least").select(
            F.col("to").alias("node"), F.col("least").alias("to"))
        down = stored(smaller.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "components")


# ---------------------------------------------------------------- influence

def _mixing_weights(sums: dict, n_earlier: int) -> list[float]:
    """Shares of the last rounds' results, newest first, whose changes cancel out best."""
    products = np.array([[sums[f"p{min(i, j)}{max(i, j)}"] for j in range(n_earlier + 1)] for i in range(n_earlier + 1)])
    gram = products[0, 0] - products[0:1, 1:] - products[1:, 0:1] + products[1:, 1:]
    shares = np.linalg.lstsq(gram, products[0, 0] - products[0, 1:], rcond=1e-12)[0]
    return [1 - float(shares.sum()), *map(float, shares)]


def member_influence(profiles: DataFrame, follows: DataFrame, damping: float = DAMPING,
                     max_error: float = 1e-4) -> DataFrame:
    """``id, nickname, influence`` of every member; influence adds up to the number of members.

    A member passes ``damping`` of their influence on to those they follow, in equal
    parts, or to all members if they follow nobody. Repeated follows count once; self
    follows and unknown members not at all.

    Each round starts from the mixture of the last rounds whose changes cancel out best
    (Anderson acceleration), so groups with few follows between them do not slow it down.
    Where a mixture did not bring the summed change below ``damping`` times its least so
    far, plain rounds follow, which always do. Rounds end when every member lies within
    ``max_error`` of the exact solution, relative to its value: if no value changes by
    more than e * (1 - damping), the exact ones lie between 1 / (1 + e) and 1 / (1 - e)
    times the new ones.
    """
    members = profiles.select("id")
    links = follows.where("id1 != id2").select("id1", "id2").distinct()
    for end in ("id1", "id2"):
        links = skew_split_join(links, members.withColumnRenamed("id", end), end, "left_semi")
    links = stored(links, "follow_links")
    out = stored(links.groupBy(F.col("id1").alias("id")).agg(F.count("*").alias("out")), "follow_counts")
    # Members who follow very many others: few by construction, so their parts are broadcast.
    hot = stored(hot_keys(links, "id1"), "busy_followers")
    # One row per member, or per few thousand follows, is joined in each round instead of one per follow.
    followed = stored(skew_split_join(links, out.withColumnRenamed("id", "id1"), "id1")
                      .groupBy("id1", F.pmod(F.xxhash64("id2"), F.ceil(F.col("out") / 4096)).alias("slice"))
                      .agg(F.collect_list("id2").alias("followed")).drop("slice"), "followed")
    busy = followed.join(F.broadcast(hot), "id1", "left_semi")
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = followed.join(F.broadcast(hot), "id1", "left_anti").repartition(partitions, "id1") \
        .sortWithinPartitions("id1").persist()
    # Results and changes of the last rounds, newest first.
    state = stored(members.join(out, "id", "left").select(
        "id", F.coalesce("out", F.lit(0)).alias("out"), F.array(F.lit(1.0)).alias("results"),
        F.array(F.lit(0.0)).alias("changes")), "influence")
    n, idle = state.agg(F.count("*"), F.count_if(F.col("out") == 0)).first()
    weights, least, rounds = [1.0], float("inf"), 0
    while n:
        start = sum((F.col("results")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
        parts = state.where("out > 0").select(F.col("id").alias("id1"), (start / F.col("out")).alias("part"))
        busy_parts = parts.join(F.broadcast(hot), "id1", "left_semi")
        received = busy.join(F.broadcast(busy_parts), "id1").unionByName(others.join(parts, "id1")) \
            .select(F.explode("followed").alias("id"), "part").groupBy("id").agg(F.sum("part").alias("received"))
        result = (1 - damping) + damping * (F.coalesce("received", F.lit(0.0)) + idle / n)
        kept = min(rounds, MIXED_ROUNDS)
        state = stored(state.join(received, "id", "left").select("id", "out", "results", "changes", start.alias("start"), result.alias("result")).select(
            "id", "out", F.concat(F.array("result"), F.slice("results", 1, kept)).alias("results"),
            F.concat(F.array(F.col("result") - F.col("start")), F.slice("changes", 1, kept)).alias("changes")), "influence")
        change = F.col("changes")
        sums = state.agg(
            F.max(F.abs(change[0])).alias("most"), F.sum(F.abs(change[0])).alias("moved"),
            *[F.sum(F.when(F.col("out") == 0, F.col("results")[i]).otherwise(0.0)).alias(f"idle{i}") for i in range(kept + 1)],
            *[F.sum(change[i] * change[j]).alias(f"p{i}{j}") for i in range(kept + 1) for j in range(i, kept + 1)]).first().asDict()
        if sums["most"] <= (1 - damping) * max_error / (1 + max_error):
            break
        mixed = sums["moved"] <= damping * least
        least = min(least, sums["moved"])
        weights = _mixing_weights(sums, kept) if mixed and kept else [1.0]
        idle = sum(w * sums[f"idle{i}"] for i, w in enumerate(weights))
        rounds += 1
    others.unpersist()
    return profiles.select("id", "nickname").join(state.select("id", F.col("results")[0].alias("influence")), "id")


# ---------------------------------------------------------------- suggestions

def _busy_middles(links: DataFrame) -> tuple[DataFrame, int]:
    """``middle, bit`` of members whose followers times followed far exceed their links, and all other such pairs.

    They are the ``BUSY_PER_REGION`` busiest of each region, told apart there by their bit.
    """
    ends = links.select("region", F.explode(F.array(
        F.struct(F.col("followed").alias("middle"), F.lit(1).alias("followers"), F.lit(0).alias("follows")),
        F.struct(F.col("id").alias("middle"), F.lit(0).alias("followers"), F.lit(1).alias("follows")))).alias("e"))
    pairs = F.col("followers") * F.col("follows")
    middles = stored(ends.select("region", "e.*").groupBy("region", "middle")
                     .agg(F.sum("followers").alias("followers"), F.sum("follows").alias("follows"))
                     .select("region", "middle", pairs.alias("pairs"), (F.col("followers") + F.col("follows")).alias("links"))
                     .where("pairs > 0"), "middles")
    busiest = Window.partitionBy("region").orderBy(F.desc("pairs"), "middle")
    busy = stored(middles.where(F.col("pairs") > BUSY_PAIRS_PER_LINK * F.col("links"))
                  .withColumn("place", F.row_number().over(busiest)).where(F.col("place") <= BUSY_PER_REGION)
                  .select("middle", F.expr("shiftleft(1, place - 1)").alias("bit")), "busy_middles")
    return busy, middles.join(F.broadcast(busy), "middle", "left_anti").agg(F.sum("pairs")).first()[0] or 0


def follow_suggestions(profiles: DataFrame, follows: DataFrame, k: int = 10) -> DataFrame:
    """``id, rank, suggested_id, nickname, shared``: up to ``k`` members to follow next.

    Candidates are followed by ``shared`` of the members that the member follows, all in
    one region, and not yet followed themselves. More shared ones come first, then
    smaller ids.

    The two steps meet in the member in the middle. A celebrity's followers are not paired
    with all whom the celebrity follows. All who follow the same celebrities of a region
    share one ranking of the members whom those follow, and each takes its first places: as
    many as are wanted, plus those that they may have to pass over. A candidate below these
    can only be among the best if another middle leads to it too, and then it is paired.
    """
    partitions = enough_partitions(follows)
    pairs = endpoint_attribute(mutual_counts(follows.where("id1 != id2"), partitions), profiles, "region_code",
                               partitions).where("v_a = v_b")
    links = stored(pairs.select(F.col("v_a").alias("region"), F.explode(F.array(
        F.when(F.col("n_ab") > 0, F.struct(F.col("id_a").alias("id"), F.col("id_b").alias("followed"))),
        F.when(F.col("n_ba") > 0, F.struct(F.col("id_b").alias("id"), F.col("id_a").alias("followed"))))).alias("l"))
        .where("l is not null").select("region", "l.*"), "region_links")
    busy, n_pairs = _busy_middles(links)
    to_busy, from_busy = (F.broadcast(busy.withColumnRenamed("middle", end)) for end in ("followed", "id"))
    # The celebrities that a member follows, and those that follow a candidate, as bits.
    followers = stored(links.join(to_busy, "followed", "left").groupBy("region", "id").agg(
        F.count("*").cast("int").alias("links"), F.bit_or(F.coalesce("bit", F.lit(0))).alias("stars")), "followers")
    candidates = stored(links.join(from_busy, "id").groupBy("region", F.col("followed").alias("suggested_id")).agg(
        F.bit_or("bit").alias("fans")), "candidates")
    common = F.bit_count(F.col("stars").bitwiseAND(F.coalesce("fans", F.lit(0)))).alias("common")

    best_first = Window.partitionBy("region", "stars").orderBy(F.desc("common"), "suggested_id")
    ranking = stored(candidates.join(F.broadcast(followers.where("stars > 0").select("region", "stars").distinct()), "region")
                     .select("region", "stars", "suggested_id", common).where("common > 0")
                     .withColumn("place", F.row_number().over(best_first)), "ranking")
    # Passed over are the member and those already followed.
    places = followers.where("stars > 0").select(
        "region", "stars", "id", F.explode(F.sequence(F.lit(1), F.col("links") + 1 + k)).alias("place"))
    listed = skew_split_join(places, ranking, ["region", "stars", "place"])

    firsts = stored(skew_split_join(links.join(to_busy, "followed", "left_anti"), followers.select("id", "stars"), "id")
                    .select("id", F.col("followed").alias("middle"), "stars"), "first_steps")
    seconds = stored(skew_split_join(links.join(from_busy, "id", "left_anti").select(
        F.col("id").alias("middle"), F.col("followed").alias("suggested_id")),
        candidates.select("suggested_id", "fans"), "suggested_id", "left"), "second_steps")
    partitions = max(partitions, -(-n_pairs // ROWS_PER_TASK))
    two_steps = skew_split_join(firsts, seconds, "middle", dim_unique=False, partitions=partitions)
    # Links that exist take part in the count, which marks them without another join.
    counted = two_steps.select("id", "suggested_id", F.lit(1).alias("step"), common).unionByName(
        listed.select("id", "suggested_id", F.lit(0).alias("step"), "common")).unionByName(
        links.select("id", F.col("followed").alias("suggested_id"), F.lit(None).cast("int").alias("step"), F.lit(0).alias("common"))) \
        .where("id != suggested_id").repartition(partitions, "id", "suggested_id").groupBy("id", "suggested_id").agg(
            (F.sum("step") + F.max("common")).alias("shared"), F.count("step").alias("steps"), F.count("*").alias("rows")) \
        .where("steps = rows")
    in_order = Window.partitionBy("id").orderBy(F.desc("shared"), "suggested_id")
    best = stored(counted.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
                  .select("id", "rank", "suggested_id", "shared"), "suggestions")
    names = profiles.select(F.col("id").alias("suggested_id"), "nickname")
    return skew_split_join(best, names, "suggested_id").select("id", "rank", "suggested_id", "nickname", "shared")


FOLLOW_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT f.id1 AS m, f.id2 AS v FROM follows f JOIN profiles a ON a.id = f.id1
           JOIN profiles b ON b.id = f.id2 WHERE f.id1 <> f.id2 AND a.region_code = b.region_code),
c AS (SELECT x.m, y.v AS c, count(*) AS shared FROM l x JOIN l y ON x.v = y.m
      WHERE x.m <> y.v AND NOT EXISTS (SELECT 1 FROM l z WHERE z.m = x.m AND z.v = y.v) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY shared DESC, c) AS INTEGER) AS rank FROM c)
SELECT r.m AS id, r.rank, r.c AS suggested_id, p.nickname, r.shared FROM r JOIN profiles p ON p.id = r.c WHERE r.rank <= 10
"""
