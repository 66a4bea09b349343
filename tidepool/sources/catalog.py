"""Catalog sinks: managed tables and temporary views for later SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, path: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` with ``df`` and return a scan of the stored table.

    With ``path`` the table is external (its files live there, e.g. on shared
    storage); otherwise it is a managed table in the session's warehouse.
    Reading the stored copy back cuts the lineage for later queries.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose each DataFrame to ``spark.sql`` under its keyword name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
