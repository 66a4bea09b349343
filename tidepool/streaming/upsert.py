"""A keyed result table maintained by a streaming aggregation.

The running aggregate lives in the query's state store. Each micro-batch emits the rows
whose aggregate changed (update mode), and ``UpsertLog`` keeps them in a ring of folders:
a batch replaces the one written ``2 * EVERY`` batches before it. Every ``EVERY`` batches
the newest row of each key goes into a snapshot, which replaces the one before the last.
So the table's size follows its keys, not the number of batches.

Whenever a reader comes, one snapshot is complete and all later batches are in the ring,
also while the other snapshot is being written. Rows carry their batch, and the newest row
of a key counts. A batch that is replayed after a failure replaces itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches between two snapshots.
EVERY = 16


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str], every: int = EVERY):
        self.path, self.keys, self.every = path.rstrip("/"), list(keys), every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink for the batch's updated rows."""
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{self.path}/ring/slot={batch_id % (2 * self.every)}")
        if (batch_id + 1) % self.every == 0:
            number = batch_id // self.every
            newest = self._newest(batch.sparkSession, ["ring", f"snapshots/slot={(number + 1) % 2}"])
            newest.write.mode("overwrite").parquet(f"{self.path}/snapshots/slot={number % 2}")

    def _newest(self, spark: SparkSession, folders: list[str]) -> DataFrame | None:
        """The newest row of each key in those of the folders that exist."""
        rows = None
        for folder in folders:
            try:
                found = spark.read.parquet(f"{self.path}/{folder}").drop("slot")
            except AnalysisException:
                continue
            rows = found if rows is None else rows.unionByName(found)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v")) \
            .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table, one row per key; None before the first batch."""
        newest = self._newest(spark, ["ring", "snapshots"])
        return None if newest is None else newest.drop("_batch")
