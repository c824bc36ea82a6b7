"""The range-chunked ordered helpers agree with a single-machine computation, hot keys included."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oddsframe.operators import segmented
from oddsframe.operators.segmented import HOT_KEY_MIN_ROWS_CONF, ordered_neighbors, row_index, running_sum, split_hot_keys


def _frame(spark, seed=7):
    rng = np.random.default_rng(seed)
    # One hot key with most rows, many small keys, ties broken by a sequence column.
    keys = ["hot"] * 3000 + [f"k{i}" for i in rng.integers(0, 200, 1500)]
    df = pd.DataFrame({"k": keys, "t": rng.integers(0, 500, len(keys)), "s": np.arange(len(keys)),
                       "v": rng.normal(size=len(keys)).round(3)})
    df.loc[rng.choice(len(df), 50, replace=False), "v"] = np.nan
    return df, spark.createDataFrame(df).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))


def test_hot_key_is_split(spark):
    _, sdf = _frame(spark)
    cold, hot = split_hot_keys(sdf, ["k"], partitions=8)
    assert hot is not None
    assert {r["k"] for r in hot.select("k").distinct().collect()} == {"hot"}
    assert cold.count() + hot.count() == sdf.count()


def test_rows_ordered_by_one_task_are_dealt_to_many(spark):
    spark.conf.set(HOT_KEY_MIN_ROWS_CONF, "1000000")
    try:
        out = row_index(spark.range(50_000), [F.col("id").desc()])
        assert out.where("id + row_index != 49999").isEmpty() and out.count() == 50_000
        assert out.select(F.spark_partition_id()).distinct().count() == 3
    finally:
        spark.conf.set(HOT_KEY_MIN_ROWS_CONF, "0")


def test_large_tables_take_more_tasks_than_the_session_has_partitions(spark, monkeypatch):
    monkeypatch.setattr(segmented, "TASK_ROWS", 100)
    _, sdf = _frame(spark)
    cold, hot = split_hot_keys(sdf, ["k"])
    assert hot.select("k").distinct().count() == 1 and cold.rdd.getNumPartitions() == 45
    assert segmented.range_chunks(hot, ["k"], ["t", "s"]).rdd.getNumPartitions() == 30
    out = running_sum(sdf, ["k"], ["t", "s"], {"c": F.lit(1)})
    assert out.groupBy("k").agg(F.max("c").alias("c"), F.count("*").alias("n")).where("c <> n").isEmpty()


def test_running_sum_matches_cumsum(spark):
    pdf, sdf = _frame(spark)
    out = running_sum(sdf, ["k"], [F.col("t"), F.col("s")], {"c": F.lit(1).cast("long")}, partitions=8).toPandas()
    exp = pdf.sort_values(["k", "t", "s"]).assign(c=lambda d: d.groupby("k").cumcount() + 1)
    got = out.sort_values(["k", "t", "s"])
    assert got["c"].tolist() == exp["c"].tolist()


def test_row_index_is_a_global_rank(spark):
    pdf, sdf = _frame(spark)
    out = row_index(sdf, [F.col("t").desc(), F.col("s")], partitions=8).toPandas().sort_values("row_index")
    exp = pdf.sort_values(["t", "s"], ascending=[False, True])
    assert out["s"].tolist() == exp["s"].tolist()
    assert out["row_index"].tolist() == list(range(len(pdf)))


def test_neighbors_match_shift(spark):
    pdf, sdf = _frame(spark)
    out = ordered_neighbors(sdf, ["k"], [F.col("t"), F.col("s")], ["v"], lags=2, leads=1, partitions=8).toPandas()
    exp = pdf.sort_values(["k", "t", "s"]).copy()
    g = exp.groupby("k")["v"]
    exp["p1"], exp["p2"], exp["n1"] = g.shift(1), g.shift(2), g.shift(-1)
    exp["h2"] = exp.groupby("k").cumcount() >= 2
    got = out.sort_values(["k", "t", "s"])
    for a, b in (("prev1_v", "p1"), ("prev2_v", "p2"), ("next1_v", "n1")):
        assert np.allclose(got[a].astype(float).to_numpy(), exp[b].to_numpy(), equal_nan=True), a
    assert got["_has_prev2"].tolist() == exp["h2"].tolist()
