"""How many clusters to use: k-means for several numbers of clusters at once, and its quality.

All runs share their passes over the points. A pass gives every point its nearest
centre in each run and combines the points into one partial sum per run and cluster, so
seven runs cost as many passes as the longest of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.clustering import moved_centres, rounded_seeds, sample_seeds

Centres = list[tuple[int, list[float]]]

QUALITY_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType(), False),
    T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType(), False), False), False),
    T.StructField("cost", T.DoubleType(), False),
    T.StructField("silhouette", T.DoubleType(), False)])


def _distance(col: str, center: Column, dim: int) -> Column:
    steps = [F.col(col)[i] - center[i] for i in range(dim)]
    return reduce(Column.__add__, [d * d for d in steps])


def _vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _assigned(points: DataFrame, runs: dict[int, Centres], col: str, dim: int) -> DataFrame:
    """One row per point and run: ``k``, the vector, and the nearest centre's ``cluster_id`` and ``d2``.

    Centres are one constant array, not part of the expression, so that all rounds
    run the same generated code. Ties go to the lowest id.
    """
    constant = F.array(*[F.struct(F.lit(k).alias("k"), F.array(*[
        F.struct(F.lit(cid).alias("cluster_id"), _vector(c).alias("center")) for cid, c in centres]).alias("centres"))
        for k, centres in runs.items()])
    near = F.array_min(F.transform("run.centres", lambda c: F.struct(
        _distance(col, c["center"], dim).alias("d2"), c["cluster_id"].alias("cluster_id"))))
    return (points.select(F.explode(constant).alias("run"), col)
            .select(F.col("run.k").alias("k"), near.alias("near"), col).select("k", "near.*", col))


def _cluster_stats(points: DataFrame, runs: dict[int, Centres], col: str, dim: int,
                   *values: Column) -> dict[int, dict[int, dict]]:
    """Per run and cluster: n, cost and ``values``, in one pass. At most one row per centre."""
    rows = (_assigned(points, runs, col, dim).groupBy("k", "cluster_id")
            .agg(F.count("*").alias("n"), F.sum("d2").alias("cost"), *values).collect())
    found: dict[int, dict[int, dict]] = {k: {} for k in runs}
    for r in rows:
        found[r["k"]][r["cluster_id"]] = r.asDict()
    return found


def _silhouettes(points: DataFrame, runs: dict[int, Centres], stats: dict[int, dict[int, dict]], col: str,
                 dim: int) -> dict[int, float]:
    """Mean silhouette of each run over squared distances, from the mean and spread of each cluster.

    The mean squared distance to the points of a cluster is that to their mean plus
    their variance, so no pair of points is formed. Leaving the point itself out of its own
    cluster takes away a zero, so the sum stays and n falls by one.
    """
    clusters = F.create_map(*[x for k, found in stats.items() for x in (F.lit(k), F.array(*[F.struct(
        F.lit(cid).alias("cluster_id"), F.lit(float(s["n"])).alias("n"), _vector([s[f"m{i}"] for i in range(dim)]).alias("mean"),
        F.lit(float(sum(s[f"v{i}"] for i in range(dim)))).alias("spread")) for cid, s in found.items()]))])
    to_clusters = F.transform(F.element_at(clusters, F.col("k")), lambda c: F.struct(
        c["cluster_id"].alias("cluster_id"), c["n"].alias("n"), (_distance(col, c["mean"], dim) + c["spread"]).alias("d")))
    placed = _assigned(points, runs, col, dim).select("k", "cluster_id", to_clusters.alias("to"))
    own = F.filter("to", lambda c: (c["cluster_id"] == F.col("cluster_id")) & (c["n"] > 1))
    others = F.filter("to", lambda c: c["cluster_id"] != F.col("cluster_id"))
    compared = placed.select("k", F.array_min(F.transform(own, lambda c: c["d"] * c["n"] / (c["n"] - 1))).alias("a"),
                             F.array_min(F.transform(others, lambda c: c["d"])).alias("b"))
    score = F.coalesce(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(),
                              F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))), F.lit(0.0))
    return dict(map(tuple, compared.groupBy("k").agg(F.avg(score)).collect()))


def compare_segment_counts(points: DataFrame, id_col: str, counts: Sequence[int] = range(2, 9), seed: int = 42,
                           max_iter: int = 25, tol: float = 0.001, round_to: int | None = None,
                           col: str = "features") -> DataFrame:
    """``k, centers, cost, silhouette`` of seeded k-means for each k in ``counts``.

    The seeds, rounds and rounding are those of a single run for that k. A k above the
    number of points gives no row. A point alone in its cluster, or without any other
    cluster, has silhouette 0.
    """
    cached = points.select(id_col, col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = cached.count()
        usable = [k for k in counts if k <= total]
        if not usable:
            return points.sparkSession.createDataFrame([], QUALITY_SCHEMA)
        # The seeds of a smaller k are the first of those of a larger one.
        seeds = rounded_seeds(sample_seeds(cached, id_col, max(usable), seed, col), round_to)
        runs = {k: seeds[:k] for k in usable}
        dim = len(seeds[0][1])
        mean = [F.avg(F.col(col)[i]) for i in range(dim)]
        step = [(m if round_to is None else F.round(m, round_to)).alias(f"m{i}") for i, m in enumerate(mean)]
        moving = dict(runs)
        for _ in range(max_iter):
            for k, stats in _cluster_stats(cached, moving, col, dim, *step).items():
                runs[k], shift = moved_centres(runs[k], stats)
                moving[k] = runs[k]
                if shift <= tol:
                    del moving[k]
            if not moving:
                break
        spread = [F.var_pop(F.col(col)[i]).alias(f"v{i}") for i in range(dim)]
        final = _cluster_stats(cached, runs, col, dim, *[m.alias(f"m{i}") for i, m in enumerate(mean)], *spread)
        quality = _silhouettes(cached, runs, final, col, dim)
        rows = [(k, [c for _, c in runs[k]], float(sum(s["cost"] for s in final[k].values())), quality[k])
                for k in usable]
        return points.sparkSession.createDataFrame(rows, QUALITY_SCHEMA)
    finally:
        cached.unpersist()
