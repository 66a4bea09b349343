"""Generators: invariants, and identical output whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import synth
from tidepool.sources.tables import SCHEMAS


def _profiles(spark, sf_dir):
    return spark.read.schema(SCHEMAS["profiles"]).parquet(f"{sf_dir}/profiles.parquet")


def test_follows_invariants(spark, sf_dir):
    prof = _profiles(spark, sf_dir)
    f = synth.generate_follows(prof, n=50_000)
    r = f.agg(F.count("*").alias("n"), F.countDistinct("rel_id").alias("ids"),
              F.min("rel_id").alias("lo"), F.max("rel_id").alias("hi"),
              F.sum((F.col("id1") == F.col("id2")).cast("int")).alias("self"),
              F.min("rel_time").alias("t0"), F.max("rel_time").alias("t1")).first()
    assert (r["n"], r["ids"], r["lo"], r["hi"], r["self"]) == (50_000, 50_000, 1, 50_000, 0)
    assert 1 <= r["t0"] and r["t1"] <= 1_000_000
    ids = prof.select(F.col("id").alias("x"))
    assert f.join(ids, f.id1 == ids.x, "left_anti").count() == 0
    assert f.join(ids, f.id2 == ids.x, "left_anti").count() == 0
    assert {r[0] for r in f.select("description").distinct().collect()} == \
        set(synth.FOLLOW_DESCRIPTIONS)


def test_follows_weighted(spark, sf_dir):
    # In-degree should track the drawn in-weights: heavier members receive more edges.
    prof = _profiles(spark, sf_dir)
    f = synth.generate_follows(prof, n=300_000)
    _, in_r = synth.member_weights(prof, 7, 10, 70, 10, 100)
    deg = f.groupBy(F.col("id2").alias("id")).count().join(in_r, "id")
    assert deg.stat.corr("count", "w") > 0.8


def test_same_rows_whatever_partitioning(spark, sf_dir):
    prof = _profiles(spark, sf_dir)
    a = synth.generate_follows(prof, n=20_000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synth.generate_follows(prof.repartition(5), n=20_000)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        c = synth.generate_activity(prof.repartition(7), n=10_001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    d = synth.generate_activity(prof, n=10_001)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_activity_invariants(spark, sf_dir):
    prof = _profiles(spark, sf_dir)
    n = 20_001
    a = synth.generate_activity(prof, n=n)
    rows = a.collect()
    assert len(rows) == n and len({r["action_id"] for r in rows}) == n
    kinds = {}
    for r in rows:
        kinds[r["action_type"]] = kinds.get(r["action_type"], 0) + 1
        assert r["by_who"] != r["what_page"] and 1 <= r["action_time"] <= 1_000_000
    assert kinds == {"viewed": n - 3000, "left a note": 1000, "poked": 2000}
    paired = (a.where("action_type <> 'viewed'").alias("x")
              .join(a.where("action_type = 'viewed'").alias("v"),
                    (F.col("x.by_who") == F.col("v.by_who"))
                    & (F.col("x.what_page") == F.col("v.what_page"))
                    & (F.col("x.action_time") == F.col("v.action_time"))
                    & (F.col("v.action_id") == F.col("x.action_id") - 1), "left_anti"))
    assert paired.count() == 0


def test_generated_profiles(spark):
    # Made-up vocabularies for the test.
    jobs, hobbies = ["a", "b", "c"], ["x", "y"]
    prof = synth.generate_profiles(spark, jobs, hobbies, n=6000, regions=5,
                                   job_weights=[0.7, 0.2, 0.1])
    rows = prof.collect()
    assert [r["id"] for r in rows] == list(range(1, 6001))
    counts = {}
    for r in rows:
        counts[r["job_title"]] = counts.get(r["job_title"], 0) + 1
        assert 1 <= r["region_code"] <= 5 and r["hobby"] in hobbies
    assert counts["a"] > counts["b"] > counts["c"] and abs(counts["a"] / 6000 - 0.7) < 0.03


def test_generated_blobs(spark):
    centers = [[0.0, 100.0], [50.0, -100.0], [200.0, 0.0]]
    blobs = synth.generate_blobs(spark, centers, [1.0, 10.0], n=3000)
    stats = blobs.groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg(F.col("features")[0]).alias("m0"),
        F.stddev(F.col("features")[1]).alias("s1")).collect()
    assert sorted(r["n"] for r in stats) == [1000, 1000, 1000]
    for r in stats:
        assert abs(r["m0"] - centers[r["cluster"]][0]) < 0.2
        assert 9.0 < r["s1"] < 11.0


def test_generated_people(spark):
    people = synth.generate_people(spark, n=20_000, side=300, rate=0.2)
    r = people.agg(F.count("*").alias("n"),
                   F.countDistinct("x", "y").alias("cells"),
                   F.sum((F.col("handshake") == "yes").cast("int")).alias("yes"),
                   F.min("age"), F.max("age"), F.min("x"), F.max("y")).first()
    assert r["n"] == 20_000 and r["cells"] == 20_000 and r["yes"] == 4_000
    assert r["min(age)"] >= 18 and r["max(age)"] <= 64 and r["min(x)"] >= 1 and r["max(y)"] <= 300
