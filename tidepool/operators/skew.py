"""Join helpers for skewed keys and size-checked broadcasts.

A single key can own a large share of all rows (a celebrity followed by
millions, a hot page, one crowded grid cell). A plain shuffle join sends every
row of such a key to one task. ``skew_split_join`` finds the keys that hold
at least ``min_share`` of the rows (by default enough to fill half of one
shuffle partition) - by construction at most ``1 / min_share`` keys - and
handles their rows apart from the rest, either
against a broadcast copy of their few dimension rows or spread over several
salted tasks. The remaining keys take the ordinary shuffle join. No row is
dropped or sampled; the branches partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the hot-key share; the default sits between them at 1 / (2 P)
# for P shuffle partitions, i.e. a key is hot once it alone would fill half
# a partition. There are never more than 1 / share hot keys.
MIN_HOT_SHARE = 1e-4
MAX_HOT_SHARE = 0.05


def default_hot_share(spark) -> float:
    """Share of rows that makes a key hot for this session's shuffle width."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_HOT_SHARE, max(MIN_HOT_SHARE, 1.0 / (2 * max(partitions, 1))))


ROWS_PER_TASK = 500_000


def enough_partitions(df: DataFrame, rows: Column | None = None) -> int:
    """Partitions that leave each task a bounded number of ``df``'s rows, however many there are.

    ``rows`` is an aggregate that gives another number of rows, such as those that ``df`` grows to.

    Rows of a few numbers compress so well that partitions sized by their shuffled bytes
    hold many millions of them, and a task that groups or sorts them needs gigabytes.
    """
    total = df.agg(F.count("*") if rows is None else rows).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))


_HOWS = ("inner", "left", "left_semi", "left_anti")


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(df: DataFrame, keys: str | Sequence[str],
             min_share: float | None = None, with_share: bool = False) -> DataFrame:
    """Key values of ``df`` holding at least ``min_share`` of its rows (and ``_share``, their part).

    At most ``floor(1 / min_share)`` rows, so the result is safe to broadcast.
    By default ``min_share`` follows :func:`default_hot_share`.
    Keys with a null part are never hot. The count is a partial (map-side
    combined) aggregate over the key columns only; the total is a scalar
    subquery over the same counts.
    """
    ks = _as_list(keys)
    if min_share is None:
        min_share = default_hot_share(df.sparkSession)
    not_null = F.lit(True)
    for k in ks:
        not_null = not_null & F.col(k).isNotNull()
    counts = df.where(not_null).groupBy(*ks).agg(F.count("*").alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(min_share)).select(
        *ks, *([(F.col("_rows") / total).alias("_share")] if with_share else []))


def _equi_join(left: DataFrame, right: DataFrame, keys: list[str], how: str,
               condition: Column | None) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = condition
    for k in keys:
        cond = cond & (left[k] == F.col(f"_r_{k}"))
    out = left.join(renamed, cond, how)
    if how in ("inner", "left"):
        out = out.drop(*[f"_r_{k}" for k in keys])
    return out


def skew_split_join(big: DataFrame, dim: DataFrame, keys: str | Sequence[str],
                    how: str = "inner", min_share: float | None = None,
                    dim_unique: bool = True,
                    condition: Column | None = None, partitions: int | None = None,
                    hot: DataFrame | None = None) -> DataFrame:
    """Join a large, possibly skewed ``big`` to ``dim`` on equal ``keys``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the rows
    of ``big`` drive the join). ``condition`` is an optional extra predicate
    over non-key columns, which must then have distinct names on the two
    sides. Rows of hot keys are handled apart from the rest:

    * ``dim_unique`` (``dim`` has one row per key): the hot keys' dimension
      rows - at most ``1 / min_share`` of them - are broadcast and joined
      map-side, so the hot rows are never shuffled;
    * otherwise the hot rows of ``big`` get a salt and the hot dimension rows
      are copied once per salt. A key has as many salts as it could fill half
      shuffle partitions, so it spreads over more tasks the more rows it has. The salt is a hash of the row and its input
      partition, so a re-run task assigns the same salts.

    All other keys use a regular shuffle join, which AQE may still re-plan. With
    ``partitions`` their rows are dealt over that many tasks, which AQE then keeps.
    With ``dim_unique``, the keys ``hot`` are handled apart instead of those found in
    ``big``, which saves computing a derived ``big`` once more to count its keys.
    """
    if how not in _HOWS:
        raise ValueError(f"skew_split_join supports {_HOWS}")
    ks = _as_list(keys)
    hot = F.broadcast(hot_keys(big, ks, min_share) if hot is None else hot)
    big_cold = big.join(hot, ks, "left_anti")
    if partitions:
        big_cold = big_cold.repartition(partitions, *ks)
    if dim_unique:
        dim_hot = dim.join(hot, ks, "left_semi")
        hot_part = _equi_join(big.join(hot, ks, "left_semi"), F.broadcast(dim_hot), ks, how, condition)
    else:
        halves = 2 * int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = F.broadcast(hot_keys(big, ks, min_share, with_share=True).select(
            *ks, F.ceil(F.col("_share") * halves).alias("_salts")))
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in big.columns]),
                      F.col("_salts"))
        salted_big = big.join(salts, ks).withColumn("_salt", salt).drop("_salts")
        salted_dim = dim.join(salts, ks).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))).drop("_salts")
        hot_part = _equi_join(salted_big, salted_dim, ks + ["_salt"], how, condition)
        hot_part = hot_part.drop("_salt")
    cold_part = _equi_join(big_cold, dim, ks, how, condition)
    return hot_part.unionByName(cold_part)


def skew_split_step(df: DataFrame, key: str, step: Callable[[DataFrame], DataFrame], partitions: int,
                    counted: DataFrame | None = None) -> DataFrame:
    """``step(df)`` for a ``step`` that takes the rows of each ``key`` on their own, such as the first few of a key.

    Most rows are dealt by key over ``partitions`` tasks before the step, which then needs
    no other shuffle. Rows of keys that would fill half such a task stay where they are, so
    that Spark can cut them down there before they meet. The keys are counted in ``counted``
    instead of ``df`` if it has much the same keys and is cheaper to read.
    """
    hot = F.broadcast(hot_keys(df if counted is None else counted, key, max(MIN_HOT_SHARE, 1 / (2 * partitions))))
    return step(df.join(hot, key, "left_semi")).unionByName(
        step(df.join(hot, key, "left_anti").repartition(partitions, key)))


def lookup_join(big: DataFrame, table: DataFrame, key: str, max_rows: int,
                how: str = "left") -> DataFrame:
    """Join ``big`` to a lookup ``table`` unique on ``key`` (both sides name it ``key``).

    The table's rows are counted first: within ``max_rows`` it is broadcast
    and the join runs map-side; beyond that the join goes through
    :func:`skew_split_join`, because lookup keys such as words are very
    unevenly used (a handful of words make up a large share of all tokens).
    """
    if table.count() <= max_rows:
        return big.join(F.broadcast(table), key, how)
    return skew_split_join(big, table, key, how)
