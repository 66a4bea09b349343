"""Connected components of links between documents, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import fresh_work_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from the files, whatever happens to an executor.
    """
    path = fresh_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has two columns of node numbers. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it knows, which
    takes few rounds even for long chains. No neighbourhood is ever gathered.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "to")).alias("x")).first()
        if state == before or not state.n:
            return links.select("node", F.col("to").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        links = both.join(least, "node").where("to > node") \
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        hung = links.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(hung.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "links")
