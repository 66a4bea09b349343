"""Streaming jobs: incremental runs with restarts end at the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import reviews as review_ops
from tidepool.operators import social as social_ops
from tidepool.sources.tables import SCHEMAS
from tidepool.streaming import jobs
from tidepool.streaming.sources import stream_folder
from tidepool.streaming.upsert import UpsertLog


def _batches(df, n):
    # Split a table into n slices by a hash of its columns, to land as separate files.
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def _run_in_phases(spark, tmp_path, table, name, start, phases=2):
    watch = str(tmp_path / "incoming")
    out, ck = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    parts = _batches(table, 4)
    per_phase = len(parts) // phases
    for p in range(phases):
        for part in parts[p * per_phase:(p + 1) * per_phase]:
            part.coalesce(1).write.mode("append").parquet(watch)
        src = stream_folder(spark, watch, name, max_files_per_trigger=1)
        start(src, out, ck).awaitTermination()
    # A restart with nothing new must not change the result.
    start(stream_folder(spark, watch, name), out, ck).awaitTermination()
    return out


def test_page_counts_restart(spark, sf_dir, tmp_path):
    act = spark.read.schema(SCHEMAS["activity"]).parquet(f"{sf_dir}/activity.parquet")
    out = _run_in_phases(spark, tmp_path, act, "activity", jobs.page_counts_query)
    got = UpsertLog(out, ["what_page"]).read(spark)
    want = social_ops.page_counts(act)
    assert got.count() == want.count()
    assert got.exceptAll(want.select("what_page", "n")).count() == 0


def test_window_counts_restart(spark, sf_dir, tmp_path):
    act = spark.read.schema(SCHEMAS["activity"]).parquet(f"{sf_dir}/activity.parquet")
    out = _run_in_phases(spark, tmp_path, act, "activity", jobs.window_counts_query)
    got = UpsertLog(out, ["window_start", "action_type"]).read(spark)
    start = (F.floor(F.col("action_time") / 10000) * 10000).cast("bigint").alias("window_start")
    want = act.groupBy(start, "action_type").agg(F.count("*").alias("n"))
    assert got.count() == want.count()
    assert got.select("window_start", "action_type", "n").exceptAll(want).count() == 0


def test_last_seen_and_in_degree(spark, sf_dir):
    act = spark.read.schema(SCHEMAS["activity"]).parquet(f"{sf_dir}/activity.parquet")
    want = act.groupBy("by_who").agg(F.max("action_time").alias("last_action_time"),
                                     F.count("*").alias("actions"))
    got = jobs.last_seen_stream(spark, sf_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    fol = spark.read.schema(SCHEMAS["follows"]).parquet(f"{sf_dir}/follows.parquet")
    want = social_ops.in_degree_counts(fol)
    got = jobs.in_degree_stream(spark, sf_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_dedup_restart(spark, sf_dir, tmp_path):
    act = spark.read.schema(SCHEMAS["activity"]).parquet(f"{sf_dir}/activity.parquet")
    out = _run_in_phases(spark, tmp_path, act, "activity", jobs.dedup_query)
    got = spark.read.schema(SCHEMAS["activity"]).parquet(out)
    want = act.dropDuplicates()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_high_ratings_stream(spark, sf_dir, tmp_path):
    rev = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    out = _run_in_phases(spark, tmp_path, rev, "reviews", jobs.high_ratings_query)
    got = spark.read.schema(SCHEMAS["reviews"]).parquet(out)
    want = review_ops.high_ratings(rev)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_dedup_keeps_late_rows(spark, tmp_path):
    """A distinct row that arrives long after newer ones is kept; copies are not."""
    schema = "action_id long, action_time long"
    for ticks in ([900_000, 900_001], [1, 900_000]):
        spark.createDataFrame([(t, t) for t in ticks], schema).coalesce(1) \
            .write.mode("append").parquet(f"{tmp_path}/in")
        source = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        jobs.dedup_query(source, f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted(r.action_time for r in rows) == [1, 900_000, 900_001]


def test_keyed_table_grows_with_its_keys(spark, tmp_path):
    table, want, sizes = UpsertLog(f"{tmp_path}/t", ["k"], every=2), {}, []
    for batch_id in [*range(7), 6, *range(7, 12)]:  # batch 6 is replayed
        rows = [(k, batch_id * 10 + k) for k in range(batch_id % 3, 9, 2)] + [(None, batch_id)]
        want.update(rows)
        table.write_batch(spark.createDataFrame(rows, "k long, n long"), batch_id)
        found = table.read(spark).collect()
        assert len(found) == len(want) and {r.k: r.n for r in found} == want
        sizes.append(spark.read.parquet(f"{tmp_path}/t/ring").count())
    assert max(sizes) <= 4 * 6 and spark.read.parquet(f"{tmp_path}/t/snapshots").count() <= 2 * len(want)
