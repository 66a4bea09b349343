"""Seeded k-means (Lloyd's algorithm) and cluster profiling.

Points are rows with an ``ARRAY<DOUBLE>`` feature vector. Centres are tiny
(k rows) and travel to the tasks as literals inside the expressions, the
DataFrame form of shipping them in the job configuration. The nearest
centre is ``least`` over ``(squared distance, cluster_id)`` structs, which is
code-generated and breaks ties toward the lowest id. One Lloyd round is one
aggregation: every task combines its points into k partial sums (map-side),
so a cluster holding a third of all points never lands on one task; only k
rows come back to the driver per round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_FEATURES = ["avg_credit_limit", "total_credit_cards", "total_visits_bank",
                 "total_visits_online", "total_calls_made"]

CENTRES_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
])


# ---------------------------------------------------------------- inputs

def valid_vector(col: str, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements, none of them null."""
    c = F.col(col)
    return (c.isNotNull() & (F.size(c) == dim)
            & ~F.exists(c, lambda x: x.isNull()))


def valid_points(points: DataFrame, dim: int = 4, col: str = "features") -> DataFrame:
    """Rows whose vector is usable; all others are left out of every step."""
    return points.where(valid_vector(col, dim))


def prepare_features(df: DataFrame, id_cols: Sequence[str],
                     feature_cols: Sequence[str]) -> DataFrame:
    """Identifiers plus ``features``; rows with a null feature are left out."""
    complete = F.lit(True)
    for c in feature_cols:
        complete = complete & F.col(c).isNotNull()
    return (df.where(complete)
            .select(*id_cols, F.array(*[F.col(c).cast("double") for c in feature_cols])
                    .alias("features")))


def quarantine_incomplete(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Rows with at least one null feature, with a ``reason`` naming the columns."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in feature_cols])
    incomplete = F.lit(False)
    for c in feature_cols:
        incomplete = incomplete | F.col(c).isNull()
    return (df.where(incomplete)
            .withColumn("reason", F.concat(F.lit("null feature: "), missing)))


def prepare_card_features(cards: DataFrame) -> DataFrame:
    """``sl_no, customer_key, features`` of the five unscaled card features."""
    return prepare_features(cards, ["sl_no", "customer_key"], CARD_FEATURES)


PREPARE_CARD_FEATURES_SQL = """
SELECT sl_no, customer_key,
       [avg_credit_limit, total_credit_cards, total_visits_bank, total_visits_online,
        total_calls_made] AS features
FROM card_customers
WHERE avg_credit_limit IS NOT NULL AND total_credit_cards IS NOT NULL
  AND total_visits_bank IS NOT NULL AND total_visits_online IS NOT NULL
  AND total_calls_made IS NOT NULL
"""


def sample_seeds(points: DataFrame, id_col: str, k: int = 3, seed: int = 42,
                 col: str = "features") -> DataFrame:
    """k distinct input rows as centres ``cluster_id = 0..k-1``.

    Rows are ranked by a hash of (seed, id), then id, so the choice depends
    only on the data and the seed, never on partitioning. The ranking is a
    bounded top-k; only k rows reach the driver, where their number is
    checked.
    """
    chosen = (points.select(id_col, col)
              .orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
              .limit(k).collect())
    if len(chosen) < k:
        raise ValueError(f"sample_seeds needs {k} valid points, found {len(chosen)}")
    spark = points.sparkSession
    rows = [(i, [float(v) for v in r[col]]) for i, r in enumerate(chosen)]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


# ---------------------------------------------------------------- assignment

def _centres_list(centres: DataFrame | Sequence[tuple[int, Sequence[float]]]):
    if isinstance(centres, DataFrame):
        rows = centres.select("cluster_id", "center").collect()
        return sorted((int(r[0]), [float(v) for v in r[1]]) for r in rows)
    return sorted((int(c), [float(v) for v in v_]) for c, v_ in centres)


def squared_distance(col: str, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from the vector column to a literal centre."""
    terms = [(F.col(col)[i] - F.lit(float(v))) * (F.col(col)[i] - F.lit(float(v)))
             for i, v in enumerate(center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(col: str, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest centre; ties go to the lowest id."""
    options = [F.struct(squared_distance(col, c).alias("d2"), F.lit(cid).alias("cluster_id"))
               for cid, c in centres]
    return options[0] if len(options) == 1 else F.least(*options)


def assign_clusters(points: DataFrame, centres, col: str = "features") -> DataFrame:
    """Input columns plus ``cluster_id`` of the nearest centre. No shuffle."""
    cs = _centres_list(centres)
    return points.withColumn("cluster_id", nearest_centre(col, cs)["cluster_id"])


def assign_with_centers(points: DataFrame, centres, id_col: str = "point_id",
                        col: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """``id, cluster_id, features, center`` with the chosen centre's vector attached.

    The centre vector is picked from a literal map, so no join is needed. Columns
    named in ``keep`` follow the id.
    """
    cs = _centres_list(centres)
    lookup = F.create_map(*[x for cid, c in cs
                            for x in (F.lit(cid), F.array(*[F.lit(float(v)) for v in c]))])
    assigned = assign_clusters(points, cs, col)
    return assigned.select(id_col, *keep, "cluster_id", col,
                           F.element_at(lookup, F.col("cluster_id")).alias("center"))


# ---------------------------------------------------------------- Lloyd rounds

@dataclass
class RoundResult:
    centres: list[tuple[int, list[float]]]
    counts: dict[int, int]
    cost: float
    max_shift: float


def _round_to(x: Column, digits: int | None) -> Column:
    return x if digits is None else F.round(x, digits)


def lloyd_round(points: DataFrame, centres: Sequence[tuple[int, Sequence[float]]],
                col: str = "features", round_to: int | None = None) -> RoundResult:
    """One assignment-and-mean step as a single aggregation job.

    Returns the new centres (an empty cluster keeps its centre), the point
    count per centre, the cost (sum of squared distances to the nearest
    of the *given* centres) and the largest centre shift.
    """
    dim = len(centres[0][1])
    near = nearest_centre(col, centres)
    stats = (points.select(near.alias("nc"), col)
             .groupBy(F.col("nc.cluster_id").alias("cluster_id"))
             .agg(F.count("*").alias("n"), F.sum("nc.d2").alias("cost"),
                  *[_round_to(F.avg(F.col(col)[i]), round_to).alias(f"m{i}")
                    for i in range(dim)])
             .collect())
    by_id = {int(r["cluster_id"]): r for r in stats}
    new, shift = moved_centres(centres, by_id)
    counts = {cid: int(by_id[cid]["n"]) if cid in by_id else 0 for cid, _ in centres}
    cost = float(sum(float(r["cost"]) for r in stats))
    return RoundResult(new, counts, cost, shift)


def moved_centres(centres: Sequence[tuple[int, Sequence[float]]], means) -> tuple[list[tuple[int, list[float]]], float]:
    """Each centre at its cluster's mean (``m0, m1, ...`` of ``means[cluster_id]``), and the largest shift.

    The centre of a cluster without points stays where it is.
    """
    new = [(cid, [float(means[cid][f"m{i}"]) for i in range(len(old))] if cid in means else list(old))
           for cid, old in centres]
    return new, max(math.dist(c, old) for (_, c), (_, old) in zip(new, centres))


def update_centroids(points: DataFrame, centres, col: str = "features",
                     round_to: int | None = None) -> DataFrame:
    """One Lloyd step as a table ``cluster_id, n, center``."""
    cs = _centres_list(centres)
    res = lloyd_round(points, cs, col, round_to)
    rows = [(cid, res.counts[cid], c) for cid, c in res.centres]
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType(), False),
                           T.StructField("n", T.LongType(), False),
                           T.StructField("center", T.ArrayType(T.DoubleType(), False), False)])
    return points.sparkSession.createDataFrame(rows, schema)


@dataclass
class KMeansResult:
    centres: list[tuple[int, list[float]]]
    iterations: int
    converged: bool
    trace: list[tuple[int, float, float]]


def kmeans_fit(points: DataFrame, seeds, max_iter: int = 100, tol: float = 0.03,
               col: str = "features", round_to: int | None = None,
               store=None) -> KMeansResult:
    """Lloyd rounds from ``seeds`` until every centre moves at most ``tol``.

    The test runs after every round, from round 1 against the seeds. With
    ``round_to`` the points must already be rounded; each round's centres
    are rounded before use and before the test. The points are persisted
    (memory, spilling to disk) so each round rescans cached rows; a lost
    cache block is recomputed from the short scan lineage. ``store``, when
    given, records each finished round and supplies those that an earlier fit of
    the same points and seeds has finished
    (see ``tidepool.plans.clustering.RoundStore``).
    """
    centres = rounded_seeds(seeds, round_to)
    trace: list[tuple[int, float, float]] = []
    converged = False
    cached = points.select(col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finished = store.open(cached, centres, round_to) if store is not None else {}
        for r in range(1, max_iter + 1):
            res = finished.get(r)
            if res is None:
                res = lloyd_round(cached, centres, col, round_to)
                if store is not None:
                    store.save_round(r, res)
            trace.append((r, res.cost, res.max_shift))
            centres = res.centres
            converged = res.max_shift <= tol
            if converged:
                break
        return KMeansResult(centres, len(trace), converged, trace)
    finally:
        cached.unpersist()


def rounded_seeds(seeds, round_to: int | None) -> list[tuple[int, list[float]]]:
    """The seeds in order of their id, rounded like the points."""
    centres = _centres_list(seeds)
    return centres if round_to is None else [(cid, [_py_round(v, round_to) for v in c]) for cid, c in centres]


def _py_round(v: float, digits: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(float(v))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def kmeans_summary(points: DataFrame, fit: KMeansResult, col: str = "features") -> DataFrame:
    """``cluster_id, center, n, iterations, converged`` with n against the final centres."""
    final = lloyd_round(points, fit.centres, col)
    rows = [(cid, c, final.counts[cid], fit.iterations, fit.converged) for cid, c in fit.centres]
    schema = T.StructType([
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False)])
    return points.sparkSession.createDataFrame(rows, schema)


def cost_trace(points: DataFrame, fit: KMeansResult) -> DataFrame:
    """``round, cost, max_shift`` for every round run."""
    schema = T.StructType([T.StructField("round", T.IntegerType(), False),
                           T.StructField("cost", T.DoubleType(), False),
                           T.StructField("max_shift", T.DoubleType(), False)])
    return points.sparkSession.createDataFrame(
        [(r, c, s) for r, c, s in fit.trace], schema)


def round_vector(col: str, digits: int) -> Column:
    """Every element rounded half away from zero."""
    return F.transform(F.col(col), lambda x: F.round(x, digits))


# ---------------------------------------------------------------- profiling

def default_labels(spark, cluster_ids: Sequence[int]) -> DataFrame:
    """One ``cluster_<id>`` label per cluster id."""
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType(), False),
                           T.StructField("label", T.StringType(), False)])
    return spark.createDataFrame([(int(c), f"cluster_{int(c)}") for c in cluster_ids], schema)


def cluster_sizes(assigned: DataFrame, labels: DataFrame) -> DataFrame:
    """Members per labelled cluster, 0 for clusters that received none.

    Counting first leaves at most one row per cluster, so the labels join
    is tiny whatever the data size.
    """
    counts = assigned.groupBy("cluster_id").agg(F.count("*").alias("n"))
    return (labels.join(counts, "cluster_id", "left")
            .select("label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def cluster_summary(assigned: DataFrame, labels: DataFrame,
                    names: Sequence[str] = tuple(CARD_FEATURES),
                    digits: Sequence[int] = (0, 2, 2, 2, 2), col: str = "features") -> DataFrame:
    """Size and rounded feature means of each non-empty labelled cluster."""
    means = [F.round(F.avg(F.col(col)[i]), d).alias(name)
             for i, (name, d) in enumerate(zip(names, digits))]
    stats = assigned.groupBy("cluster_id").agg(F.count("*").alias("n"), *means)
    return stats.join(labels, "cluster_id", "inner").select("label", "n", *names)


def minmax_normalize(assigned: DataFrame, id_col: str = "sl_no",
                     col: str = "features") -> DataFrame:
    """Long form ``id, cluster_id, dim, value`` scaled to 0..1 per dimension.

    The per-dimension minimum and maximum are one global aggregate (one row
    per dimension, so the broadcast is bounded by the dimension); a constant
    dimension gives 0.0.
    """
    long = assigned.select(id_col, "cluster_id", F.posexplode(col).alias("dim", "x"))
    bounds = long.groupBy("dim").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    value = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return (long.join(F.broadcast(bounds), "dim")
            .select(id_col, "cluster_id", F.col("dim").cast("int").alias("dim"),
                    value.alias("value")))


def cluster_projection(assigned: DataFrame, labels: DataFrame, id_col: str = "sl_no",
                       planes: Sequence[tuple[int, int]] = ((0, 1), (2, 3)),
                       col: str = "features") -> DataFrame:
    """Two-dimensional views: one row per member and plane with ``x, y``."""
    views = F.array(*[F.struct(F.lit(p).alias("plane"), F.col(col)[a].alias("x"),
                               F.col(col)[b].alias("y"))
                      for p, (a, b) in enumerate(planes)])
    return (assigned.select(id_col, "cluster_id", F.explode(views).alias("v"))
            .join(F.broadcast(labels), "cluster_id", "inner")
            .select(id_col, "label", F.col("v.plane").alias("plane"),
                    F.col("v.x").alias("x"), F.col("v.y").alias("y")))
