"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidepool.sources.tables import SCHEMAS, table_path


# Input of one micro-batch unless a number of files is set: a stopped job loses no more than this.
BATCH_BYTES = 16 << 30


def watch_pattern(path: str) -> str:
    """A glob matching exactly ``path``.

    The file source watches folders or glob patterns; a one-character class
    on the last character turns a table stored as a single file into a
    pattern, and still matches a folder of part files of the same name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _limited(spark: SparkSession, name: str, max_files: int | None) -> DataStreamReader:
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*limit)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema."""
    reader = _limited(spark, name, max_files_per_trigger)
    return reader.parquet(watch_pattern(table_path(base_dir, name)))


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files landing in ``folder`` with the schema of table ``name``."""
    reader = _limited(spark, name, max_files_per_trigger)
    return reader.parquet(folder)
