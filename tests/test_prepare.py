"""Preparation steps: sparse rows, exact medians, splits and folds."""

import pytest
from pyspark.sql import functions as F

from oddsframe.operators import prepare as pp
from oddsframe.operators.sums import upto_medians
from oddsframe.plans import modelling


def test_sparse_row_limit(spark):
    cols = [f"f{i}" for i in range(26)]
    rows = [tuple([None] * 7 + [1.0] * 19), tuple([None] * 8 + [1.0] * 18)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    assert pp.drop_sparse_rows(df, cols).count() == 1


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    filled, report = pp.impute_median(df, ["x"])
    r = report.first()
    assert r["median"] == pytest.approx(2.5) and r["n_filled"] == 1
    assert sorted(x["x"] for x in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_medians_do_not_join_the_ticks_again(spark, sf001, monkeypatch):
    files, medians = [], pp.upto_medians
    monkeypatch.setattr(pp, "upto_medians", lambda df, *rest: files.append(df.inputFiles()) or medians(df, *rest))
    assert modelling.impute_median(spark, sf001).count() == 26
    assert len(files) == 1 and files[0] and not any("line_ticks" in name for name in files[0])


def test_chronological_split_sizes(spark):
    df = spark.range(11).withColumn("t", F.col("id") * 3)
    out = pp.chronological_split(df, [F.col("t")], 0.2)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}
    assert out.where("split = 'test'").agg(F.min("t")).first()[0] == 24


def test_random_split_exact_size_and_stable(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    a = {r["k"] for r in pp.random_split(df, "k").where("split = 'test'").collect()}
    b = {r["k"] for r in pp.random_split(df, "k").where("split = 'test'").collect()}
    assert len(a) == 21 and a == b


def test_expanding_folds(spark):
    df = spark.range(20).withColumnRenamed("id", "row_index")
    folds = pp.expanding_folds(df, 20, 5)
    starts = [r["s"] for r in folds.where("role = 'valid'").groupBy("fold").agg(F.min("row_index").alias("s"))
              .orderBy("fold").collect()]
    assert starts == [5, 8, 11, 14, 17]
    sizes = {r["fold"]: r["count"] for r in folds.where("role = 'valid'").groupBy("fold").count().collect()}
    assert set(sizes.values()) == {3}


def test_exact_medians_match_numpy_with_ties(spark):
    import random

    import numpy as np

    rng = random.Random(7)
    rows = []
    for _ in range(501):
        rows.append((float(rng.choice([-110, -105, 100, 120, 120, 150])),              # few values, many ties
                     rng.random() if rng.random() > 0.3 else None,                     # continuous, some nulls
                     float(rng.randint(0, 3)) if len(rows) % 2 else None,              # even count of values
                     5.0 if len(rows) == 17 else None,                                 # a single value
                     None))                                                            # no values at all
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = {f: None if np.isnan(m) else m for f, m in zip("abcde", upto_medians(df, list("abcde"))[0])}
    for i, f in enumerate("abcd"):
        vals = [r[i] for r in rows if r[i] is not None]
        assert got[f] == pytest.approx(float(np.median(vals))), f
    assert got["e"] is None
