"""The hot-key split join and step return exactly what plain ones return."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.skew import hot_keys, lookup_join, skew_split_join, skew_split_step

# Keys drawn so that key 0 is very common; None stands for a missing key.
KEYS = st.one_of(st.just(0), st.just(0), st.just(0), st.integers(1, 6), st.none())


def _frames(spark, big_keys, dim_keys):
    big = spark.createDataFrame([(i, k, i % 3) for i, k in enumerate(big_keys)],
                                "row bigint, k int, a int")
    dim = spark.createDataFrame([(k, j) for j, k in enumerate(dim_keys)], "k int, d int")
    return big, dim


def _rows(df):
    cols = sorted(df.columns)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@settings(max_examples=3, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=60), st.lists(st.integers(0, 8), max_size=12))
def test_matches_plain_join(spark, big_keys, dim_keys):
    big, dim = _frames(spark, big_keys, dim_keys)
    unique_dim = dim.dropDuplicates(["k"])
    for how in ("inner", "left", "left_anti"):
        assert _rows(skew_split_join(big, unique_dim, "k", how, min_share=0.2)) == \
            _rows(big.join(unique_dim, "k", how))
        assert _rows(skew_split_join(big, dim, "k", how, min_share=0.2, dim_unique=False)) == _rows(big.join(dim, "k", how))


def test_condition_and_hot_key_bound(spark):
    big, dim = _frames(spark, [0] * 50 + [1, 2, 3], [0, 0, 1, 2])
    cond = F.col("a") < F.col("d") + 1
    got = skew_split_join(big, dim, "k", "inner", min_share=0.2, dim_unique=False,
                          condition=cond)
    want = big.join(dim.withColumnRenamed("k", "k2"),
                    (big.k == F.col("k2")) & cond).drop("k2")
    assert _rows(got) == _rows(want)
    assert [r[0] for r in hot_keys(big, "k", 0.2).collect()] == [0]
    assert hot_keys(big, "k", 0.01).count() <= 100


@pytest.mark.parametrize("limit", [0, 100])
def test_lookup_join_either_way(spark, limit):
    big, dim = _frames(spark, [0] * 20 + [1, None, 5], [0, 1, 2])
    assert _rows(lookup_join(big, dim, "k", limit)) == _rows(big.join(dim, "k", "left"))


@pytest.mark.parametrize("rows", [0, 400])
def test_split_step_takes_each_key_whole(spark, rows):
    # Made up: key 1 has half of the rows, some have no key, and every row comes twice.
    df = spark.range(rows).selectExpr("CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 = 0 THEN NULL ELSE id % 40 END AS k", "id AS v")
    df = df.union(df)
    first = Window.partitionBy("k").orderBy(F.desc("v"))
    step = lambda d: d.distinct().withColumn("place", F.row_number().over(first)).where("place <= 3")
    want = sorted(map(repr, step(df).collect()))
    assert bool(want) == bool(rows)
    for counted in (None, df.where("k = 1"), df.where("k != 1")):
        assert sorted(map(repr, skew_split_step(df, "k", step, 4, counted).collect())) == want
