"""Bucketed neighbours and running totals equal plain windows over whole groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.functions.ordered import (
    with_next,
    with_previous,
    with_running_max_before,
    with_running_sum,
)


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for g in ("hot", "a", "b"):
        n = 400 if g == "hot" else 5
        ts = rnd.sample(range(10_000), n)
        for i, t in enumerate(ts):
            data.append((g, t, i, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 20_000)))
    return spark.createDataFrame(data, "g string, t long, k long, v int, w long")


@pytest.mark.parametrize("width", [1, 37, 1000, 100_000])
def test_helpers_match_windows(rows, width):
    df = rows.withColumn("_b", F.floor(F.col("t") / width).cast("long"))
    order = ["t", "k"]
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "g", "t", "k",
        F.lag("v").over(w).alias("pv"),
        F.lead("w").over(w).alias("nw"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sv"),
        F.max("w").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mw"),
    )
    got = with_previous(df, ["g"], "_b", order, ["v"], "p_")
    got = with_next(got, ["g"], "_b", order, ["w"], "n_")
    got = with_running_sum(got, ["g"], "_b", order, "v", "sv")
    got = with_running_max_before(got, ["g"], "_b", order, "w", "mw")
    got = got.select("g", "t", "k", F.col("p_v").alias("pv"), F.col("n_w").alias("nw"), "sv", "mw")
    def key(r):
        return (r.g, r.t, r.k)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
