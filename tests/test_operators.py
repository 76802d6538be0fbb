"""The distributed operators agree with brute force on small inputs, skewed
ones included."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketfin.operators import (first_row_per_key, left_join_spread_nulls,
                                 lower_quantile, ranked_running_total)


def skewed_rows(n, seed):
    """Values where one value holds a third of the rows, plus NULLs."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            v = 7.0
        elif i % 17 == 0:
            v = None
        else:
            v = float(rnd.randint(0, 50))
        rows.append((f"p{i:05d}", rnd.choice(["SP", "RJ", None]), v))
    return rows


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_rank_and_running_total_match_a_global_window(spark, slices):
    df = spark.createDataFrame(skewed_rows(600, slices), "person string, state string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("person").asc(), F.col("state").asc_nulls_first()]
    got = ranked_running_total(df, order, "v", partitions=slices, running_col="run")
    window = Window.orderBy(*order)
    expected = df.select("person", "state", F.row_number().over(window).alias("rank_"),
                         F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("run_"))
    joined = got.join(expected.withColumnRenamed("person", "p_").withColumnRenamed("state", "s_"),
                      (F.col("person") == F.col("p_")) & F.col("state").eqNullSafe(F.col("s_")))
    assert joined.count() == 600
    bad = joined.where((F.col("rank") != F.col("rank_")) | ~F.col("run").eqNullSafe(F.col("run_")))
    assert bad.count() == 0
    totals = got.select("row_count", "grand_total").distinct().collect()
    assert len(totals) == 1 and totals[0]["row_count"] == 600


@pytest.mark.parametrize("slices", [1, 3, 16])
@pytest.mark.parametrize("q", [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0])
def test_lower_quantile_is_the_value_of_rank_ceil_qn(spark, q, slices):
    rows = skewed_rows(301, 5)
    df = spark.createDataFrame(rows, "person string, state string, v double")
    values = sorted(v for _, _, v in rows if v is not None)
    k = max(1, math.ceil(q * len(values)))
    assert lower_quantile(df, "v", q, partitions=slices).first()[0] == values[k - 1]


def test_lower_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert lower_quantile(df, "v", 0.75).first()[0] is None


def test_first_row_per_key_with_a_hot_key(spark):
    rows = [("hot", f"{i:04d}", None if i % 5 == 0 else "x") for i in range(500)] + [(None, "b", "y"), (None, "a", None)]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    got = {r["k"]: (r["a"], r["b"]) for r in first_row_per_key(df, ["k"]).collect()}
    assert got == {"hot": ("0000", None), None: ("a", None)}


def test_left_join_spreading_nulls_keeps_every_row(spark):
    left = spark.createDataFrame([(i, None if i % 2 else f"c{i % 4}") for i in range(40)], "id int, key string")
    right = spark.createDataFrame([("c0", "zero"), ("c2", "two")], "key string, label string")
    got = {r["id"]: r["label"] for r in left_join_spread_nulls(left, right, "key", ["label"], ["id"]).collect()}
    assert len(got) == 40
    assert all(got[i] is None for i in range(1, 40, 2))
    assert all(got[i] == ("zero" if i % 4 == 0 else "two") for i in range(0, 40, 2))
