"""Table-generation jobs: synthetic follows and activity over existing members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import synth as ops
from tidepool.sources.tables import read_table


def generate_follows(spark: SparkSession, data_dir: str, n: int = 20_000_000,
                     seed: int = 7) -> DataFrame:
    return ops.generate_follows(read_table(spark, data_dir, "profiles"), n, seed)


def generate_activity(spark: SparkSession, data_dir: str, n: int = 10_000_000,
                      seed: int = 7) -> DataFrame:
    return ops.generate_activity(read_table(spark, data_dir, "profiles"), n, seed)


def run_generate(spark: SparkSession, data_dir: str, output_dir: str,
                 follows: int = 20_000_000, activity: int = 10_000_000, seed: int = 7) -> None:
    """Write generated ``follows`` and ``activity`` tables next to each other (Parquet)."""
    out = output_dir.rstrip("/")
    generate_follows(spark, data_dir, follows, seed).write.mode("overwrite").parquet(
        f"{out}/follows.parquet")
    generate_activity(spark, data_dir, activity, seed).write.mode("overwrite").parquet(
        f"{out}/activity.parquet")
