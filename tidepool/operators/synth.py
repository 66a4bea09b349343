"""Distributed generators of follow edges and activity logs between members.

Every random choice is a hash of (seed, purpose, row id), so the output
depends only on the inputs and parameters, never on partitioning or retries.
Rows come from ``spark.range``; members are picked with probability
proportional to a per-member weight through a distributed weighted draw:

1. members sorted by id get cumulative weight ranges ``[start, start + w)``
   (a prefix sum computed per block of ids plus one small table of block
   offsets - no single task sees all members);
2. each member's range is cut into buckets of ``BUCKET`` weight units;
3. a row draws ``u`` uniformly in ``[0, total)`` and equi-joins its bucket,
   keeping the member whose range holds ``u``.

Buckets hold equal weight, so the join has no hot key. The second endpoint
of an edge is drawn from the weights with the first endpoint's range cut
out, which is exact conditional sampling, so no self-edge can appear and no
retry is needed.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# The 20 relationship descriptions used for generated follow edges.
FOLLOW_DESCRIPTIONS = [
    "book club", "cousin", "dog park", "fan of their work", "ferry companion",
    "festival friend", "former landlord", "local shop", "met at a market", "neighbour",
    "night class", "old classmate", "online forum", "pen pal", "same choir", "sibling",
    "teammate", "travel group", "volunteer crew", "workshop partner",
]
MAX_TICK = 1_000_000
BUCKET = 128


def draw(seed: int, purpose: str, *cols: Column) -> Column:
    """A non-negative 63-bit hash of (seed, purpose, cols...)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *cols), F.lit(2 ** 62))


def uniform_int(seed: int, purpose: str, lo: int, hi: int, *cols: Column) -> Column:
    """An integer in ``lo..hi`` drawn from the hash."""
    return (F.lit(lo) + draw(seed, purpose, *cols) % F.lit(hi - lo + 1)).cast("bigint")


def weight_ranges(members: DataFrame, weight: Column, blocks: int | None = None) -> DataFrame:
    """``id, w, start``: cumulative weight ranges over members sorted by id.

    Members are cut into id blocks at approximate quantiles (a few cut
    points brought to the driver and used as literals, so every recompute
    assigns the same blocks); a running sum within each block plus the
    block's offset from a table with one row per block gives ``start``.
    The values depend only on the sorted order, not on the cut points.
    """
    spark = members.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = members.select("id", weight.cast("bigint").alias("w"))
    cuts: list[int] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        found = weighted.agg(F.percentile_approx("id", probs, 10_000)).first()[0] or []
        cuts = sorted({int(c) for c in found})
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    blocked = weighted.withColumn(
        "_blk", F.size(F.filter(cut_arr, lambda c: c < F.col("id"))))
    local = blocked.withColumn(
        "_cum", F.sum("w").over(Window.partitionBy("_blk").orderBy("id")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = blocked.groupBy("_blk").agg(F.sum("w").alias("_tot"))
    # One row per block: the running sum over blocks is over that tiny table.
    offsets = totals.select(
        "_blk", F.coalesce(F.sum("_tot").over(Window.orderBy("_blk").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_blk")
            .select("id", "w", (F.col("_off") + F.col("_cum") - F.col("w")).alias("start")))


def _buckets(ranges: DataFrame, prefix: str) -> DataFrame:
    first = F.floor(F.col("start") / BUCKET)
    last = F.floor((F.col("start") + F.col("w") - 1) / BUCKET)
    return ranges.select(F.col("id").alias(f"{prefix}id"), F.col("start").alias(f"{prefix}start"),
                         F.col("w").alias(f"{prefix}w"),
                         F.explode(F.sequence(first, last)).alias("_bucket"))


def _pick(rows: DataFrame, u: Column, ranges: DataFrame, prefix: str) -> DataFrame:
    """Attach the member whose weight range holds ``u`` (columns ``<prefix>id`` ...)."""
    with_u = rows.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") / BUCKET))
    hit = (F.col("_u") >= F.col(f"{prefix}start")) & (
        F.col("_u") < F.col(f"{prefix}start") + F.col(f"{prefix}w"))
    return (with_u.join(_buckets(ranges, prefix), "_bucket", "inner").where(hit)
            .drop("_u", "_bucket"))


def member_weights(profiles: DataFrame, seed: int, src_lo: int, src_hi: int,
                   dst_lo: int, dst_hi: int) -> tuple[DataFrame, DataFrame]:
    """Out (source) and in (target) weight ranges for every profile id."""
    ids = profiles.select("id").where(F.col("id").isNotNull())
    out_ranges = weight_ranges(ids, uniform_int(seed, "out-weight", src_lo, src_hi, F.col("id")))
    in_ranges = weight_ranges(ids, uniform_int(seed, "in-weight", dst_lo, dst_hi, F.col("id")))
    return out_ranges, in_ranges


def _pairs(spark: SparkSession, rows: DataFrame, key: str, seed: int,
           out_ranges: DataFrame, in_ranges: DataFrame) -> DataFrame:
    """Add ``src`` (by out-weight) and ``dst`` (by in-weight, never ``src``) per row."""
    tot_out = out_ranges.select(F.sum("w")).first()[0]
    tot_in = in_ranges.select(F.sum("w")).first()[0]
    src = _pick(rows, draw(seed, "source", F.col(key)) % F.lit(tot_out), out_ranges, "s_")
    own_in = in_ranges.select(F.col("id").alias("s_id"), F.col("start").alias("_own_start"),
                              F.col("w").alias("_own_w"))
    src = src.join(own_in, "s_id", "inner")
    # Draw in the target weights with the source's own range cut out.
    v = draw(seed, "target", F.col(key)) % (F.lit(tot_in) - F.col("_own_w"))
    v = F.when(v >= F.col("_own_start"), v + F.col("_own_w")).otherwise(v)
    both = _pick(src, v, in_ranges, "t_")
    return both.select("*").drop("s_start", "s_w", "t_start", "t_w", "_own_start", "_own_w")


def generate_follows(profiles: DataFrame, n: int = 20_000_000, seed: int = 7) -> DataFrame:
    """``rel_id 1..n, id1, id2, rel_time, description`` between profile ids.

    Out-weights are 10..70 and in-weights 10..100 per member; pairs may
    repeat; ``id1 <> id2`` always holds.
    """
    spark = profiles.sparkSession
    out_r, in_r = member_weights(profiles, seed, 10, 70, 10, 100)
    rows = spark.range(1, n + 1).withColumnRenamed("id", "rel_id")
    picked = _pairs(spark, rows, "rel_id", seed, out_r, in_r)
    descriptions = F.array(*[F.lit(d) for d in FOLLOW_DESCRIPTIONS])
    desc_idx = (draw(seed, "description", F.col("rel_id")) % len(FOLLOW_DESCRIPTIONS)).cast("int")
    return picked.select(
        F.col("rel_id").cast("bigint").alias("rel_id"),
        F.col("s_id").alias("id1"), F.col("t_id").alias("id2"),
        uniform_int(seed, "rel-time", 1, MAX_TICK, F.col("rel_id")).alias("rel_time"),
        F.element_at(descriptions, desc_idx + 1).alias("description"))


def activity_plan(n: int) -> tuple[int, int, int, int]:
    """Interactions for ``n`` rows: (lone views, note pairs, poke pairs, total).

    70% of rows are lone views, 10% belong to view-and-note pairs and 20% to
    view-and-poke pairs; any odd row left over is one more lone view.
    """
    notes = round(0.05 * n)
    pokes = round(0.10 * n)
    lone = n - 2 * (notes + pokes)
    return lone, notes, pokes, lone + notes + pokes


def generate_activity(profiles: DataFrame, n: int = 10_000_000, seed: int = 7) -> DataFrame:
    """``action_id, by_who, what_page, action_type, action_time`` between profile ids.

    One interaction (actor, page, tick) yields one ``viewed`` row, or a
    ``viewed`` row plus a ``left a note`` or ``poked`` row with the same actor,
    page and tick. Actors are drawn by activity weight (10..70), pages by
    popularity (10..100), never the actor's own page. ``action_id`` is unique.
    """
    spark = profiles.sparkSession
    lone, notes, pokes, total = activity_plan(n)
    out_r, in_r = member_weights(profiles, seed + 1, 10, 70, 10, 100)
    rows = spark.range(0, total).withColumnRenamed("id", "interaction")
    picked = _pairs(spark, rows, "interaction", seed + 1, out_r, in_r)
    i = F.col("interaction")
    second = (F.when(i < lone, F.lit(None).cast("string"))
              .when(i < lone + notes, F.lit("left a note")).otherwise(F.lit("poked")))
    kinds = F.when(second.isNull(), F.array(F.lit("viewed"))).otherwise(
        F.array(F.lit("viewed"), second))
    tick = uniform_int(seed, "action-time", 1, MAX_TICK, i)
    exploded = picked.select(i, F.col("s_id").alias("by_who"), F.col("t_id").alias("what_page"),
                             tick.alias("action_time"),
                             F.posexplode(kinds).alias("k", "action_type"))
    return exploded.select((F.col("interaction") * 2 + F.col("k") + 1).cast("bigint")
                           .alias("action_id"),
                           "by_who", "what_page", "action_type", "action_time")


# ---------------------------------------------------------------- tables from nothing

def weighted_choice(seed: int, purpose: str, key: Column, values: list[str],
                    weights: list[float] | None = None) -> Column:
    """One of ``values`` per row, with probability proportional to ``weights``.

    A hash uniform is compared with the cumulative weights, so the choice
    depends only on (seed, purpose, key).
    """
    if weights is None:
        weights = [1.0] * len(values)
    total = float(sum(weights))
    u = draw(seed, purpose, key).cast("double") / F.lit(float(2 ** 62))
    out = F.lit(values[-1])
    cum = 0.0
    bounds = []
    for v, w in zip(values, weights):
        cum += w / total
        bounds.append((cum, v))
    for bound, v in reversed(bounds[:-1]):
        out = F.when(u < F.lit(bound), F.lit(v)).otherwise(out)
    return out


def generate_profiles(spark: SparkSession, jobs: list[str], hobbies: list[str],
                      n: int = 200_000, regions: int = 50, seed: int = 7,
                      job_weights: list[float] | None = None,
                      hobby_weights: list[float] | None = None) -> DataFrame:
    """``id 1..n, nickname, job_title, region_code 1..regions, hobby`` members."""
    rows = spark.range(1, n + 1)
    i = F.col("id")
    return rows.select(
        i.alias("id"),
        F.concat(F.lit("member_"), i.cast("string")).alias("nickname"),
        weighted_choice(seed, "job", i, jobs, job_weights).alias("job_title"),
        uniform_int(seed, "region", 1, regions, i).cast("int").alias("region_code"),
        weighted_choice(seed, "hobby", i, hobbies, hobby_weights).alias("hobby"))


def generate_blobs(spark: SparkSession, centers: list[list[float]], std: list[float],
                   n: int = 6000, seed: int = 42) -> DataFrame:
    """``point_id, cluster, features``: equal-sized Gaussian clusters.

    Row i belongs to cluster ``i mod k``; each coordinate is its centre plus
    ``std[d]`` times a standard normal from the Box-Muller transform of two
    hash uniforms.
    """
    k, dim = len(centers), len(std)
    i = F.col("id")
    cluster = (i % k).cast("int")

    def unit(purpose: str, d: int) -> Column:
        # Uniform in (0, 1]: never 0, so the logarithm below is finite.
        return (draw(seed, f"{purpose}-{d}", i).cast("double") + 1.0) / F.lit(float(2 ** 62))

    feats = []
    for d in range(dim):
        z = F.sqrt(F.lit(-2.0) * F.log(unit("u1", d))) * F.cos(F.lit(2 * 3.141592653589793)
                                                              * unit("u2", d))
        centre = F.element_at(F.array(*[F.lit(float(c[d])) for c in centers]), cluster + 1)
        feats.append(centre + F.lit(float(std[d])) * z)
    return spark.range(0, n).select(i.alias("point_id"), cluster.alias("cluster"),
                                    F.array(*feats).alias("features"))


def _affine_permutation(x: Column, size: int, seed: int, purpose: str) -> Column:
    """A bijection of ``0..size-1``: ``(a * x + c) mod size`` with ``gcd(a, size) = 1``.

    The constants come from a generator seeded by (seed, purpose), so they
    are the same on every run.
    """
    rnd = random.Random(f"{seed}-{purpose}")
    a = rnd.randrange(1, max(size, 2))
    while math.gcd(a, size) != 1:
        a = rnd.randrange(1, max(size, 2))
    c = rnd.randrange(0, max(size, 1))
    return F.pmod(x * F.lit(a) + F.lit(c), F.lit(size))


def generate_people(spark: SparkSession, n: int = 1_500_000, side: int = 15_000,
                    rate: float = 0.2, seed: int = 42) -> DataFrame:
    """``id, name, age, email, x, y, handshake``: people at distinct grid positions.

    Positions are a permutation of the ``side x side`` cells, so no two people
    share one; exactly ``floor(rate * n)`` people are flagged ``yes``, chosen
    by a second permutation of the row ids. Ages are 18..64.
    """
    if n > side * side:
        raise ValueError("more people than grid cells")
    i = F.col("id")
    cell = _affine_permutation(i, side * side, seed, "cell")
    rank = _affine_permutation(i, n, seed, "flag")
    connected = int(rate * n)
    return spark.range(0, n).select(
        i.alias("id"),
        F.concat(F.lit("person_"), i.cast("string")).alias("name"),
        uniform_int(seed, "age", 18, 64, i).cast("int").alias("age"),
        F.concat(F.lit("person_"), i.cast("string"), F.lit("@example.invalid")).alias("email"),
        (cell % side + 1).alias("x"), (F.floor(cell / side) + 1).cast("bigint").alias("y"),
        F.when(rank < connected, F.lit("yes")).otherwise(F.lit("no")).alias("handshake"))
