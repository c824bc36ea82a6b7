"""Medians, regressions and parameter search over many cuts at once, against plain single fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.operators import trees
from oddsframe.operators.sums import upto_medians
from oddsframe.plans import modelling


def plain_fit(x, y, C, weight=None, steps=60):
    """Ridge-penalised logistic regression by Newton steps; the intercept comes last."""
    x, w = np.column_stack((x, np.ones(len(x)))), np.ones(len(x)) if weight is None else weight
    ridge, beta = np.eye(x.shape[1]) / C, np.zeros(x.shape[1])
    ridge[-1, -1] = 0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta - np.linalg.solve((x.T * (w * p * (1 - p))) @ x + ridge, x.T @ (w * (p - y)) + ridge @ beta)
    return beta


def plain_standard(train, rows):
    """Rows with missing values filled by the training median, as distances from the mean in standard deviations."""
    medians = np.nan_to_num(np.array([np.nanmedian(c) if (~np.isnan(c)).any() else 0 for c in train.T]))
    train, rows = (np.where(np.isnan(a), medians, a) for a in (train, rows))
    scale = train.std(0)
    return (rows - train.mean(0)) / np.where(scale > 1e-9, scale, 1)


def made_up_games(n, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * [1, 50, 1, 1] + [0, 1000, 0, 0]
    x[rng.random((n, 4)) < 0.1] = np.nan
    y = (np.nan_to_num(x[:, 0]) + (np.nan_to_num(x[:, 1], nan=1000) - 1000) / 80 + rng.logistic(size=n) > 0.3).astype(int)
    return pd.DataFrame(x, columns=list("abcd")).assign(e=7.0, target=y, block=np.arange(n) * 5 // n)


def test_medians_before_each_cut(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=501), "b": rng.integers(-3, 3, 501).astype(float), "c": np.nan, "d": rng.normal(size=501) * 1e300,
                        "block": rng.integers(0, 4, 501)})
    pdf.loc[::7, "a"], pdf.loc[pdf.block < 2, "d"] = np.nan, np.nan
    got = upto_medians(spark.createDataFrame(pdf).replace(float("nan"), None), list("abcd"), "block", [1, 3, 4])
    want = np.array([pdf[pdf.block < cut][list("abcd")].median() for cut in (1, 3, 4)])
    np.testing.assert_array_equal(got, want)
    assert np.isnan(upto_medians(spark.createDataFrame(pdf).limit(0), ["a"])).all()


def test_depth_and_leaf_limits():
    rng = np.random.default_rng(2)
    bins, value = rng.integers(0, trees.BINS, (500, 6)), rng.normal(size=500)
    grown = lambda **p: np.bincount(trees.grow(bins, value, np.ones(500), *{"depth": 64, "leaf": 1, "split": 2, "features": 6, **p}.values(), rng))
    assert len(grown(depth=3)) <= 8 and grown(leaf=20).min() >= 20 and grown().max() <= 2 and grown(split=30).max() < 30


def test_yearly_walk_forward_equals_fits_of_one_year(spark, sf001, tmp_path):
    got = {r.year: r for r in modelling.yearly_walk_forward(spark, sf001, str(tmp_path)).collect()}
    rows = spark.read.parquet(str(tmp_path / "rows")).toPandas()
    features, first = schemas.MODEL_FEATURES, rows.year.min()
    assert len(got) >= 3 and first not in got
    for year, r in got.items():
        train, test = rows[rows.year < year], rows[rows.year == year]
        x = train[features].to_numpy(float)
        beta = plain_fit(plain_standard(x, x), train.target.to_numpy(), 0.1)
        p = 1 / (1 + np.exp(-plain_standard(x, test[features].to_numpy(float)) @ beta[:-1] - beta[-1]))
        won, odds = test.target.to_numpy(), test.moneyLineOdds.to_numpy(float)
        bet = (p >= 0.5) & ~np.isnan(odds) & (odds != 0)
        profit = np.where(won == 1, np.where(odds > 0, odds / 100, 100 / np.abs(np.where(odds == 0, 1, odds))), -1)[bet].sum()
        assert (r.train_rows, r.test_rows, r.bets) == (len(train), len(test), bet.sum())
        assert r.auc == pytest.approx(trees.auc(won, p), abs=1e-6) and r.profit_units == pytest.approx(profit)


def test_next_bets_learn_from_settled_games_only(spark, sf001, tmp_path):
    got = modelling.next_bets(spark, sf001, str(tmp_path)).toPandas()
    rows = spark.read.parquet(str(tmp_path / "rows")).toPandas()
    features = schemas.MODEL_FEATURES
    x = rows[features].astype(float)
    x, settled = x.fillna(x.median()).to_numpy(), rows.api_team_won.notna().to_numpy()
    beta = plain_fit(plain_standard(x[settled], x[settled]), rows.api_team_won[settled].astype(int).to_numpy(), 0.1)
    rows["p"] = 1 / (1 + np.exp(-plain_standard(x[settled], x) @ beta[:-1] - beta[-1]))
    games = pd.read_parquet(f"{sf001}/team_games.parquet").drop_duplicates()
    single = games.groupby(["game_id", "api_team_id"]).filter(lambda g: len(g) == 1)
    want = rows[~settled & rows.quoted.notna() & (rows.quoted != 0)].drop_duplicates(["game_id", "api_team_id"])
    want = want.merge(single[single.api_team_won.isna()][["game_id", "api_team_id"]])
    both = got.merge(want, on=["game_id", "api_team_id"])
    assert len(got) == len(want) == len(both) > 0
    np.testing.assert_allclose(both.probability, both.p, atol=1e-5)
    stake = 0.25 * np.maximum(0, (both.payout_mult * both.p - (1 - both.p)) / both.payout_mult)
    np.testing.assert_allclose(both.stake_fraction, stake, atol=1e-5)
    assert (got.recommended == (got.stake_fraction > 0)).all()


def test_feature_groups_measure_what_is_lost(spark, sf001, tmp_path):
    got = modelling.feature_groups(spark, sf001, str(tmp_path)).toPandas().set_index("left_out")
    assert dict(got.n_features) == {"none": 31, "market": 22, "movement": 18, "calendar": 27, "form": 26}
    assert got.auc_loss["none"] == 0 and got.auc.between(0.4, 1).all() and got.brier.between(0, 0.4).all()
    rows = spark.read.parquet(str(tmp_path / "rows")).toPandas()
    names = [c for c in rows.columns if c not in ("target", "later", *modelling.FORM_FEATURES)]
    train, test = rows[rows.later == 0], rows[rows.later == 1]
    beta = plain_fit(plain_standard(train[names].to_numpy(), train[names].to_numpy()), train.target.to_numpy(), 0.1)
    p = 1 / (1 + np.exp(-(plain_standard(train[names].to_numpy(), test[names].to_numpy()) @ beta[:-1] + beta[-1])))
    assert np.isclose(got.brier["form"], ((p - test.target) ** 2).mean(), atol=1e-5)


def test_paper_trading_never_looks_ahead(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/recrawls.parquet")
    order = [r["crawl_id"] for r in docs.groupBy("crawl_id").agg(F.min("fetched_at").alias("t")).orderBy("t").collect()]
    docs.union(docs.limit(40)).where(F.col("crawl_id").isin(order[:3])).write.parquet(str(tmp_path / "early/recrawls.parquet"))
    keys, known_later = ["crawl_id", "game_id", "api_team_id"], ["won", "unit_profit"]
    full, early = (modelling.paper_trading(spark, folder, str(tmp_path / name)).toPandas().set_index(keys).sort_index()
                   for folder, name in ((sf001, "a"), (str(tmp_path / "early"), "b")))
    assert full.index.is_unique and len(early) > 0
    seen = full[full.index.get_level_values("crawl_id").isin(order[:3])]
    pd.testing.assert_frame_equal(seen.drop(columns=known_later), early.drop(columns=known_later))
    assert seen.won.notna().sum() >= early.won.notna().sum()
    until = docs.groupBy("crawl_id").agg(F.max("fetched_at").alias("t")).toPandas().set_index("crawl_id").t
    assert (full.game_date.to_numpy() > until[full.index.get_level_values("crawl_id")].to_numpy()).all()
    settled = full[full.won.notna()]
    np.testing.assert_allclose(settled.unit_profit, np.where(settled.won.astype(bool), settled.payout_mult, -1))
    totals = spark.read.parquet(str(tmp_path / "a/totals")).toPandas().set_index("crawl_id")
    assert totals.bets.to_dict() == full[full.recommended].groupby("crawl_id").size().to_dict()


def test_shuffles_reach_every_row_once():
    for n in (1, 2, 12, 97, 1000):
        for step, start in modelling.shuffle_steps(n, 20, 1):
            assert sorted((i * step + start) % n for i in range(n)) == list(range(n))
    assert len(set(modelling.shuffle_steps(1000, 20, 1))) == 20 and len(modelling.shuffle_steps(0, 3, 1)) == 3
