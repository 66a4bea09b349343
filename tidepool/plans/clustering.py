"""Clustering jobs: generic points and card-customer segmentation.

``run_kmeans_job`` is the restartable batch job: it takes the points, the
seeds, an output folder, a round limit and a tolerance; invalid vectors are
set aside before the first round; every finished round's centres go to their
own folder, and a re-run on the same points and seeds with the same output
folder resumes after the last finished round. Run it as ``python -m tidepool.plans.clustering --help``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidepool.operators import clustering as ops
from tidepool.operators import segment_counts
from tidepool.session import fresh_work_path
from tidepool.sources.delimited import vector_fields, write_delimited
from tidepool.sources.tables import read_table

POINTS_DIM = 4
CARD_ROUNDING = 4


class RoundStore:
    """Centres of finished rounds under ``<base>/run=<key>/round=<r>``, for resuming.

    The key is made from the points, the seeds and the rounding, which together
    settle every round. A job over other points or seeds in the same folder
    therefore starts anew, and one with another round limit or tolerance uses the
    finished rounds as far as they serve it. Each round is one small Parquet write
    (k rows). Spark's job commit makes its files appear only once they are
    complete, so a stop part-way through a write leaves the previous round as the
    last one. A job that is through calls :meth:`finish`, which leaves only its own rounds.
    """

    SCHEMA = T.StructType([
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("cost", T.DoubleType(), False),
        T.StructField("max_shift", T.DoubleType(), False),
    ])

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.run = None
        self.rounds: dict[int, ops.RoundResult] = {}

    def open(self, points: DataFrame, seeds: list[tuple[int, list[float]]],
             round_to: int | None) -> dict[int, ops.RoundResult]:
        """Choose the folder for these inputs; the rounds it holds, by number."""
        row = F.xxhash64(*points.columns)
        sums = points.agg(F.count("*"), F.sum(row.cast("decimal(20,0)")),
                          F.bit_xor(F.xxhash64(row))).first()
        made_from = repr((tuple(sums), seeds, round_to))
        self.run = f"{self.base}/run=r{hashlib.sha256(made_from.encode()).hexdigest()[:16]}"
        self.rounds = {}
        try:
            rows = self.spark.read.parquet(self.run).orderBy("round", "cluster_id").collect()
        except AnalysisException:
            return {}
        rounds: dict[int, ops.RoundResult] = {}
        for r in rows:
            found = rounds.setdefault(int(r["round"]), ops.RoundResult([], {}, r["cost"], r["max_shift"]))
            found.centres.append((r["cluster_id"], list(r["center"])))
            found.counts[r["cluster_id"]] = r["n"]
        self.rounds = dict(rounds)
        return rounds

    def _rows(self, result: ops.RoundResult) -> list[tuple]:
        return [(cid, c, result.counts[cid], result.cost, result.max_shift) for cid, c in result.centres]

    def save_round(self, r: int, result: ops.RoundResult) -> None:
        self.rounds[r] = result
        (self.spark.createDataFrame(self._rows(result), self.SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.run}/round={r}"))

    def finish(self, fit: ops.KMeansResult) -> None:
        """Replace everything in the folder by the rounds of this fit."""
        run = self.run.rsplit("run=", 1)[1]
        rows = [(run, r, *row) for r in range(1, fit.iterations + 1) for row in self._rows(self.rounds[r])]
        schema = T.StructType([T.StructField("run", T.StringType()), T.StructField("round", T.IntegerType()),
                               *self.SCHEMA.fields])
        (self.spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("overwrite").partitionBy("run", "round").parquet(self.base))


# ---------------------------------------------------------------- generic points

def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_points(read_table(spark, data_dir, "points"), POINTS_DIM)


def sample_seeds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return ops.sample_seeds(valid_points(spark, data_dir), "point_id", k, seed)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    points = valid_points(spark, data_dir)
    return ops.assign_clusters(points, sample_seeds(spark, data_dir))


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    points = valid_points(spark, data_dir)
    return ops.update_centroids(points, sample_seeds(spark, data_dir))


def _fit_points(spark: SparkSession, data_dir: str, max_iter: int = 100, tol: float = 0.03):
    points = valid_points(spark, data_dir)
    fit = ops.kmeans_fit(points, sample_seeds(spark, data_dir), max_iter, tol)
    return points, fit


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points, fit = _fit_points(spark, data_dir)
    return ops.kmeans_summary(points, fit)


def kmeans_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    points, fit = _fit_points(spark, data_dir)
    return ops.cost_trace(points, fit)


def assign_with_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    points, fit = _fit_points(spark, data_dir)
    return ops.assign_with_centers(points, fit.centres, "point_id")


# ---------------------------------------------------------------- card customers

def prepare_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.prepare_card_features(read_table(spark, data_dir, "card_customers"))


def card_points(cards: DataFrame) -> DataFrame:
    """Card feature vectors rounded to the job's 4 decimals."""
    return (ops.prepare_card_features(cards)
            .withColumn("features", ops.round_vector("features", CARD_ROUNDING)))


def fit_cards(points: DataFrame, seeds: DataFrame | None = None, max_iter: int = 25, tol: float = 0.001,
              store: RoundStore | None = None) -> ops.KMeansResult:
    """Seeded k-means on the rounded card features."""
    if seeds is None:
        seeds = ops.sample_seeds(points, "sl_no", 3, 42)
    return ops.kmeans_fit(points, seeds, max_iter, tol, round_to=CARD_ROUNDING, store=store)


def segment_cards(cards: DataFrame, seeds: DataFrame | None = None, max_iter: int = 25,
                  tol: float = 0.001) -> DataFrame:
    """Every valid customer with the nearest final centre."""
    points = card_points(cards)
    fit = fit_cards(points, seeds, max_iter, tol)
    return ops.assign_with_centers(points, fit.centres, "sl_no", keep=["customer_key"])


def kmeans_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_cards(read_table(spark, data_dir, "card_customers"))


def _labelled_cards(spark: SparkSession, data_dir: str):
    assigned = kmeans_cards(spark, data_dir)
    return assigned, ops.default_labels(spark, range(3))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cluster_sizes(*_labelled_cards(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cluster_summary(*_labelled_cards(spark, data_dir))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = _labelled_cards(spark, data_dir)
    return ops.minmax_normalize(assigned, "sl_no")


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cluster_projection(*_labelled_cards(spark, data_dir), id_col="sl_no")


def compare_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    points = card_points(read_table(spark, data_dir, "card_customers"))
    return segment_counts.compare_segment_counts(points, "sl_no", round_to=CARD_ROUNDING)


# ---------------------------------------------------------------- restartable jobs

def run_kmeans_job(spark: SparkSession, points: DataFrame, seeds: DataFrame, output_dir: str,
                   max_iter: int, tol: float, id_col: str, dim: int,
                   round_to: int | None = None) -> ops.KMeansResult:
    """Fit k-means with per-round centre folders and resume; write the labelled points.

    Layout under ``output_dir``: ``rejected/`` (invalid vectors with a reason),
    ``rounds/run=<key>/round=<r>/`` (centres after round r), ``final/`` (labelled
    points as comma-separated text, with ``round_to`` decimals when set).
    """
    out = output_dir.rstrip("/")
    ok = ops.valid_vector("features", dim)
    (points.where(~ok).withColumn("reason", F.lit("invalid vector"))
     .select(id_col, "features", "reason")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    good = points.where(ok)
    if round_to is not None:
        good = good.withColumn("features", ops.round_vector("features", round_to))
    store = RoundStore(spark, f"{out}/rounds")
    fit = ops.kmeans_fit(good, seeds, max_iter, tol, round_to=round_to, store=store)
    store.finish(fit)
    labelled = ops.assign_with_centers(good, fit.centres, id_col)
    write_delimited(labelled.select(id_col, "cluster_id", *vector_fields("features", dim, round_to),
                                    *vector_fields("center", dim, round_to)), f"{out}/final", sep=",")
    return fit


def run_card_segmentation(spark: SparkSession, cards: DataFrame, seeds: DataFrame | None,
                          output_dir: str, max_iter: int = 25, tol: float = 0.001) -> DataFrame:
    """The card job: one clustering run and everything drawn from it.

    Returns one row per cluster: cluster_id, center, n, iterations, converged. Folders
    under ``output_dir``, all replaced by each run:

    * ``quarantine``: customers with a missing feature; ``features``: the others' vectors, as text
    * ``rounds``: the centres after each round, from which a stopped run goes on
    * ``final``: each customer with cluster and centre, as text with 4 decimals
    * ``segments``: the rows that are returned
    * ``cluster_sizes``, ``cluster_summary``, ``minmax_normalize``, ``cluster_projection``:
      the tables behind the charts
    """
    out, dim = output_dir.rstrip("/"), len(ops.CARD_FEATURES)

    def replaced(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    replaced("quarantine", ops.quarantine_incomplete(cards, ops.CARD_FEATURES))
    points, store = card_points(cards), RoundStore(spark, f"{out}/rounds")
    write_delimited(ops.prepare_card_features(cards).select(*vector_fields("features", dim)), f"{out}/features", sep=",")
    fit = fit_cards(points, seeds, max_iter, tol, store)
    store.finish(fit)
    labelled = ops.assign_with_centers(points, fit.centres, "sl_no", keep=["customer_key"])
    write_delimited(labelled.select("sl_no", "customer_key", "cluster_id",
                                    *vector_fields("features", dim, CARD_ROUNDING),
                                    *vector_fields("center", dim, CARD_ROUNDING)),
                    f"{out}/final", sep=",")
    labels = ops.default_labels(spark, [cid for cid, _ in fit.centres])
    replaced("cluster_sizes", ops.cluster_sizes(labelled, labels))
    replaced("cluster_summary", ops.cluster_summary(labelled, labels))
    replaced("minmax_normalize", ops.minmax_normalize(labelled, "sl_no"))
    replaced("cluster_projection", ops.cluster_projection(labelled, labels, id_col="sl_no"))
    return replaced("segments", ops.kmeans_summary(points, fit))


def card_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_card_segmentation(spark, read_table(spark, data_dir, "card_customers"), None,
                                 fresh_work_path(spark, "card_segmentation"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Seeded k-means over a points table.")
    parser.add_argument("--points", required=True, help="Parquet folder with id and features")
    parser.add_argument("--seeds", help="Parquet folder with cluster_id and center")
    parser.add_argument("--out", required=True, help="output folder (reused to resume)")
    parser.add_argument("--id-col", default="point_id")
    parser.add_argument("--dim", type=int, default=POINTS_DIM)
    parser.add_argument("--max-iter", type=int, default=100)
    parser.add_argument("--tol", type=float, default=0.03)
    parser.add_argument("--round-to", type=int)
    parser.add_argument("--k", type=int, default=3)
    args = parser.parse_args(argv)
    from tidepool.session import build_session
    spark = build_session("tidepool-kmeans")
    points = spark.read.parquet(args.points)
    if args.seeds:
        seeds = spark.read.parquet(args.seeds)
    else:
        seeds = ops.sample_seeds(points.where(ops.valid_vector("features", args.dim)),
                                 args.id_col, args.k, 42)
    fit = run_kmeans_job(spark, points, seeds, args.out, args.max_iter, args.tol,
                         args.id_col, args.dim, args.round_to)
    print(f"iterations={fit.iterations} converged={fit.converged}")


if __name__ == "__main__":
    main()
