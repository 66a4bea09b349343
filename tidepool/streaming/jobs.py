"""Streaming jobs over the activity, follow and review logs.

``run_*`` functions start a query (by default ``availableNow``: process what
has arrived, then stop; pass ``processing_time`` to run continuously) and
return it. The ``*_stream(spark, data_dir)`` functions run a job to the end
over a table in a fresh folder under the checkpoint root and return the
result table as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.reviews import high_ratings
from tidepool.session import fresh_work_path
from tidepool.streaming.sources import stream_table
from tidepool.streaming.upsert import UpsertLog

WINDOW_TICKS = 10_000


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def run_keyed_counts(events: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column],
                     key_names: Sequence[str], table_path: str, checkpoint: str,
                     processing_time: str | None = None) -> StreamingQuery:
    """Maintain ``aggs`` per key in an :class:`UpsertLog` at ``table_path``."""
    log = UpsertLog(table_path, key_names)
    agg = events.groupBy(*keys).agg(*aggs)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(log.write_batch))
    return _trigger(writer, processing_time).start()


def page_counts_query(activity: DataFrame, table_path: str, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Rows per non-null page, repeated and late rows included."""
    return run_keyed_counts(activity.where(F.col("what_page").isNotNull()), ["what_page"],
                            [F.count("*").alias("n")], ["what_page"], table_path, checkpoint,
                            processing_time)


def last_seen_query(activity: DataFrame, table_path: str, checkpoint: str,
                    processing_time: str | None = None) -> StreamingQuery:
    """Latest action tick and action count per actor."""
    return run_keyed_counts(activity, ["by_who"],
                            [F.max("action_time").alias("last_action_time"),
                             F.count("*").alias("actions")],
                            ["by_who"], table_path, checkpoint, processing_time)


def in_degree_query(follows: DataFrame, table_path: str, checkpoint: str,
                    processing_time: str | None = None) -> StreamingQuery:
    """Follower rows per followed member."""
    return run_keyed_counts(follows, [F.col("id2").alias("id")], [F.count("*").alias("n")],
                            ["id"], table_path, checkpoint, processing_time)


def window_counts_query(activity: DataFrame, table_path: str, checkpoint: str,
                        width: int = WINDOW_TICKS,
                        processing_time: str | None = None) -> StreamingQuery:
    """Rows per (tick window, action type); late rows update their own window.

    No watermark is needed to bound the state: it holds one counter per
    window and type, which grows with the time range, not with the data.
    """
    start = (F.floor(F.col("action_time") / F.lit(width)) * F.lit(width)).cast("bigint")
    return run_keyed_counts(activity, [start.alias("window_start"), "action_type"],
                            [F.count("*").alias("n")], ["window_start", "action_type"],
                            table_path, checkpoint, processing_time)


def high_ratings_query(reviews: DataFrame, table_path: str, checkpoint: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append kept reviews to a Parquet table (the file sink commits each batch once)."""
    writer = (high_ratings(reviews).writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def dedup_query(activity: DataFrame, table_path: str, checkpoint: str,
                processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct activity row once.

    The state keeps every distinct row seen, so copies are recognised and late
    first copies are kept however late they arrive.
    """
    writer = (activity.dropDuplicates().writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


# ---------------------------------------------------------------- run to the end

def _run(spark: SparkSession, purpose: str, start) -> str:
    work = fresh_work_path(spark, purpose)
    query = start(f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/table"


def _upserted(spark: SparkSession, path: str, keys: list[str], empty: DataFrame) -> DataFrame:
    table = UpsertLog(path, keys).read(spark)
    return empty if table is None else table


def page_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "activity")
    path = _run(spark, "page_counts", lambda t, c: page_counts_query(src, t, c))
    empty = spark.createDataFrame([], "what_page bigint, n bigint")
    return _upserted(spark, path, ["what_page"], empty).select("what_page", "n")


def last_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "activity")
    path = _run(spark, "last_seen", lambda t, c: last_seen_query(src, t, c))
    empty = spark.createDataFrame([], "by_who bigint, last_action_time bigint, actions bigint")
    return (_upserted(spark, path, ["by_who"], empty)
            .select("by_who", "last_action_time", "actions"))


def in_degree_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "follows")
    path = _run(spark, "in_degree", lambda t, c: in_degree_query(src, t, c))
    empty = spark.createDataFrame([], "id bigint, n bigint")
    return _upserted(spark, path, ["id"], empty).select("id", "n")


def activity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "activity")
    path = _run(spark, "window_counts", lambda t, c: window_counts_query(src, t, c))
    empty = spark.createDataFrame([], "window_start bigint, action_type string, n bigint")
    return (_upserted(spark, path, ["window_start", "action_type"], empty)
            .select("window_start", "action_type", "n"))


def high_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "reviews")
    path = _run(spark, "high_ratings", lambda t, c: high_ratings_query(src, t, c))
    return spark.read.schema(src.schema).parquet(path)


def activity_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = stream_table(spark, data_dir, "activity")
    path = _run(spark, "activity_dedup", lambda t, c: dedup_query(src, t, c))
    return spark.read.schema(src.schema).parquet(path)


QUERIES = {
    "page_counts": ("activity", page_counts_query),
    "last_seen": ("activity", last_seen_query),
    "in_degree": ("follows", in_degree_query),
    "window_counts": ("activity", window_counts_query),
    "high_ratings": ("reviews", high_ratings_query),
    "activity_dedup": ("activity", dedup_query),
}


def main(argv: list[str] | None = None) -> None:
    """``python -m tidepool.streaming.jobs JOB SOURCE_FOLDER TABLE CHECKPOINT``.

    Without ``--every`` the job processes what has arrived and stops; with
    it, the job runs until stopped, one micro-batch per interval. Restarting
    with the same checkpoint continues where it stopped.
    """
    import argparse

    from tidepool.session import build_session
    from tidepool.streaming.sources import stream_folder

    parser = argparse.ArgumentParser(description="Run one streaming job.")
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("source", help="folder where Parquet files of the input table land")
    parser.add_argument("table", help="result table folder")
    parser.add_argument("checkpoint", help="checkpoint folder on shared storage")
    parser.add_argument("--every", help="trigger interval such as '1 minute'")
    parser.add_argument("--max-files", type=int, help="files per micro-batch")
    args = parser.parse_args(argv)
    spark = build_session(f"tidepool-{args.job}")
    name, start = QUERIES[args.job]
    src = stream_folder(spark, args.source, name, args.max_files)
    start(src, args.table, args.checkpoint, processing_time=args.every).awaitTermination()


if __name__ == "__main__":
    main()
