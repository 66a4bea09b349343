"""Proximity jobs over the flagged ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import spatial as ops
from tidepool.sources.tables import read_table


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    # Full and connected sets both derive from the one flagged table.
    return read_table(spark, data_dir, "people")


def pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.pairs_within(_people(spark, data_dir))


def people_near_any(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_near_any(_people(spark, data_dir))


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.neighbor_counts(_people(spark, data_dir))


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.contact_list(_people(spark, data_dir))


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.contact_groups(_people(spark, data_dir))
