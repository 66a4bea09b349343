"""k-means and cluster profiling against a NumPy brute force and worked cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import clustering as ops
from tidepool.plans import clustering as jobs
from tidepool.sources.delimited import read_points

from tests.conftest import assert_same_rows


def _numpy_kmeans(x, centres, max_iter, tol, round_to=None):
    c = np.array(centres, dtype=float)
    it, converged = 0, False
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        if round_to is not None:
            new = np.round(new, round_to)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift <= tol:
            converged = True
            break
    return c, it, converged


def test_worked_case(spark):
    pts = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in
                                 enumerate([(0, 0), (0, 2), (10, 0), (10, 2), (5, 0)])],
                                "point_id bigint, features array<double>")
    seeds = [(0, [0.0, 0.0]), (1, [10.0, 0.0]), (2, [100.0, 100.0])]
    labels = [r["cluster_id"] for r in ops.assign_clusters(pts, seeds).orderBy("point_id").collect()]
    assert labels == [0, 0, 1, 1, 0]
    upd = {r["cluster_id"]: (r["n"], r["center"]) for r in ops.update_centroids(pts, seeds).collect()}
    assert upd[2] == (0, [100.0, 100.0])
    assert upd[0][0] == 3 and np.allclose(upd[0][1], [5 / 3, 2 / 3])
    fit = ops.kmeans_fit(pts, seeds, 10, 0.001)
    assert fit.iterations == 2 and fit.converged
    assigned = ops.assign_with_centers(pts, fit.centres)
    lab = ops.default_labels(spark, [0, 1, 2]).withColumnRenamed("label", "label")
    sizes = {r["label"]: r["n"] for r in ops.cluster_sizes(assigned, lab).collect()}
    assert sizes == {"cluster_0": 3, "cluster_1": 2, "cluster_2": 0}
    summary = ops.cluster_summary(assigned, lab, names=["a", "b"], digits=[0, 2])
    assert sorted(r["label"] for r in summary.collect()) == ["cluster_0", "cluster_1"]


def test_invalid_points_left_out(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, None), (3, [1.0, 2.0, 3.0]),
                                (4, [1.0, None, 3.0, 4.0])],
                               "point_id bigint, features array<double>")
    assert [r[0] for r in ops.valid_points(df, 4).collect()] == [1]


def test_seeds_are_stable_and_distinct(spark, sf_dir):
    a = jobs.sample_seeds(spark, sf_dir).collect()
    pts = jobs.valid_points(spark, sf_dir).repartition(7)
    b = ops.sample_seeds(pts, "point_id", 3, 42).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len({tuple(r["center"]) for r in a}) == 3
    with pytest.raises(ValueError):
        ops.sample_seeds(pts.limit(2), "point_id", 3, 42)


def test_kmeans_points_matches_numpy(spark, sf_dir):
    got = jobs.kmeans_points(spark, sf_dir).orderBy("cluster_id").collect()
    x = np.array([r["features"] for r in jobs.valid_points(spark, sf_dir).collect()])
    seeds = [r["center"] for r in jobs.sample_seeds(spark, sf_dir).orderBy("cluster_id").collect()]
    c, it, conv = _numpy_kmeans(x, seeds, 100, 0.03)
    assert got[0]["iterations"] == it and got[0]["converged"] == conv
    for r, want in zip(got, c):
        assert np.allclose(r["center"], want, rtol=1e-9)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert [r["n"] for r in got] == [int((d == j).sum()) for j in range(3)]
    trace = jobs.kmeans_cost_trace(spark, sf_dir).orderBy("round").collect()
    assert len(trace) == it
    costs = [r["cost"] for r in trace]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(costs, costs[1:]))


def test_kmeans_cards_matches_numpy(spark, sf_dir):
    got = jobs.kmeans_cards(spark, sf_dir)
    pts = jobs.card_points(spark.read.parquet(f"{sf_dir}/card_customers.parquet"))
    x = np.array([r["features"] for r in pts.orderBy("sl_no").collect()])
    seeds = [r["center"] for r in ops.sample_seeds(pts, "sl_no", 3, 42).orderBy("cluster_id").collect()]
    c, _, _ = _numpy_kmeans(x, seeds, 25, 0.001, round_to=4)
    centres = {r["cluster_id"]: r["center"] for r in got.select("cluster_id", "center").distinct().collect()}
    for j, want in enumerate(c):
        if j in centres:
            assert np.allclose(centres[j], want, atol=1e-4)
    assert got.count() == pts.count()


def test_prepare_card_features_matches_duckdb(spark, duck, sf_dir):
    assert_same_rows(jobs.prepare_card_features(spark, sf_dir), duck,
                     ops.PREPARE_CARD_FEATURES_SQL)


def test_profiles_of_cards(spark, sf_dir):
    assigned = jobs.kmeans_cards(spark, sf_dir)
    n = assigned.count()
    sizes = jobs.cluster_sizes(spark, sf_dir).collect()
    assert sum(r["n"] for r in sizes) == n and len(sizes) == 3
    norm = jobs.minmax_normalize(spark, sf_dir)
    assert norm.count() == 5 * n
    lo, hi = norm.agg(F.min("value"), F.max("value")).first()
    assert lo == 0.0 and hi == 1.0
    assert jobs.cluster_projection(spark, sf_dir).count() == 2 * n


class _StopAfter(jobs.RoundStore):
    def __init__(self, spark, base, stop):
        super().__init__(spark, base)
        self.stop = stop

    def save_round(self, r, *a, **kw):
        super().save_round(r, *a, **kw)
        if r == self.stop:
            raise RuntimeError("stopped")


def test_resume_after_stop(spark, sf_dir, tmp_path):
    points = jobs.valid_points(spark, sf_dir)
    seeds = jobs.sample_seeds(spark, sf_dir)
    base = str(tmp_path / "rounds")
    with pytest.raises(RuntimeError):
        ops.kmeans_fit(points, seeds, 100, 0.03, store=_StopAfter(spark, base, 2))
    resumed = ops.kmeans_fit(points, seeds, 100, 0.03, store=jobs.RoundStore(spark, base))
    straight = ops.kmeans_fit(points, seeds, 100, 0.03)
    assert resumed.iterations == straight.iterations
    assert resumed.centres == straight.centres


def test_used_folder_never_answers_for_other_inputs(spark, tmp_path):
    base = str(tmp_path / "rounds")
    points = spark.createDataFrame([(i, [float(i % 7), float(i % 11)]) for i in range(60)],
                                   "point_id long, features array<double>")
    moved = points.withColumn("features", F.transform("features", lambda x: x * 3 + 100))
    seeds, others = [(0, [0.0, 0.0]), (1, [6.0, 9.0])], [(0, [1.0, 9.0]), (1, [5.0, 0.0])]
    for table, start, rounds, tol in [(points, seeds, 2, 0.0), (moved, seeds, 20, 0.0), (points, others, 20, 0.0),
                                      (points, seeds, 20, 0.0), (points, seeds, 20, 1.0), (points, seeds, 1, 0.0)]:
        used = ops.kmeans_fit(table, start, rounds, tol, store=jobs.RoundStore(spark, base))
        fresh = ops.kmeans_fit(table, start, rounds, tol)
        assert (used.iterations, used.converged) == (fresh.iterations, fresh.converged)
        for (_, a), (_, b) in zip(used.centres, fresh.centres, strict=True):
            assert a == pytest.approx(b)


def test_card_job_writes_outputs(spark, sf_dir, tmp_path):
    out = str(tmp_path / "cards")
    cards = spark.read.parquet(f"{sf_dir}/card_customers.parquet")
    jobs.run_card_segmentation(spark, cards, None, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == \
        cards.count() - jobs.prepare_card_features(spark, sf_dir).count()
    line = spark.read.text(f"{out}/final").first()[0]
    assert len(line.split(",")) == 3 + 10 and "." in line
    written = read_points(spark, f"{out}/features", 5)
    prepared = jobs.prepare_card_features(spark, sf_dir).select("features")
    assert written.exceptAll(prepared).isEmpty() and prepared.exceptAll(written).isEmpty()
