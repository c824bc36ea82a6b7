"""Threshold reports, Kelly sizing, ledgers and metrics on a six-bet worked example."""

import datetime as dt

import pytest
from oddsframe.operators import metrics as om
from oddsframe.operators import strategy as st

BETS = [  # moneyline, probability, outcome
    (150.0, 0.60, 1), (-200.0, 0.75, 0), (-110.0, 0.55, 1), (100.0, 0.50, 0), (-300.0, 0.70, 1), (250.0, 0.40, 1),
]


@pytest.fixture(scope="module")
def strategy(spark):
    picks, games = [], []
    for i, (odds, p, y) in enumerate(BETS, start=1):
        gid, tid = f"g{i}", f"t{i}"
        picks.append((i, "pf", "m", gid, tid, dt.datetime(2024, 1, 1), p))
        games.append((gid, dt.datetime(2024, 1, i), tid, odds, bool(y)))
    p = spark.createDataFrame(picks, "pick_id long, portfolio string, model string, game_id string, team_id string, "
                                     "placed_at timestamp, predicted_prob double")
    g = spark.createDataFrame(games, "game_id string, game_date timestamp, api_team_id string, moneyLineOdds double, "
                                     "api_team_won boolean")
    return st.strategy_table(p, g)


def test_sweep_counts_and_roi(strategy):
    rows = {r["threshold"]: r for r in st.threshold_sweep(strategy).collect()}
    assert [rows[t]["bets"] for t in sorted(rows)] == [5, 4, 3, 2, 2, 1]
    assert [round(rows[t]["roi_pct"], 4) for t in sorted(rows)] == [14.8485, 43.5606, 27.7778, -33.3333, -33.3333, -100.0]


def test_best_threshold_and_kelly(strategy):
    best = st.best_threshold(st.threshold_sweep(strategy)).first()
    assert best["threshold"] == 0.55
    k = st.kelly_recommendation(strategy).first()
    assert k["win_rate"] == pytest.approx(0.75)
    assert k["mean_payout"] == pytest.approx(0.810606, abs=1e-6)
    assert k["full_kelly"] == pytest.approx(0.441589, abs=1e-6)


def test_auc_and_confusion(strategy):
    auc = om.roc_auc(strategy).first()
    assert auc["auc"] == pytest.approx(0.375)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in om.confusion_matrix(strategy).collect()}
    assert cells == {(1, 1): 3, (1, 0): 1, (0, 1): 1, (0, 0): 1}


def test_band_edges(spark):
    from pyspark.sql import functions as F

    from oddsframe.functions import odds as fo
    df = spark.createDataFrame([(-300.0,), (-110.0,), (0.0,), (110.0,), (10000.0,), (10001.0,), (None,)], "o double")
    got = [r["b"] for r in df.select(fo.odds_band(F.col("o")).alias("b")).collect()]
    assert got == [1, 4, 5, 6, 10, None, None]
    coarse = [r["c"] for r in df.select(fo.odds_band_coarse(F.col("o")).alias("c")).collect()]
    assert coarse[:4] == ["Heavy Favorite", "Favorite", "Underdog", "Underdog"]


def _replay_flat(bets, stake, initial):
    """Bet-by-bet replay of a flat ledger: stake capped at the balance, stop once the balance is gone."""
    out, balance = [], initial
    for n, (pick, payout, outcome) in enumerate(bets, start=1):
        if balance <= 0:
            break
        size = min(stake, balance)
        profit = size * payout if outcome == 1 else 0.0 - size
        out.append((pick, n, balance, size, profit, balance + profit))
        balance += profit
    return out


def test_copies_of_one_pick_are_numbered_once_each_when_they_dominate(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [(1, "pf", "m", "g1", "t1", when, 0.6)] * 3000 + [(i, "pf", "m", "g1", "t1", when, 0.6) for i in range(2, 502)]
    picks = spark.createDataFrame(rows, "pick_id long, portfolio string, model string, game_id string, team_id string, "
                                        "placed_at timestamp, predicted_prob double")
    games = spark.createDataFrame([("g1", when + dt.timedelta(hours=1), "t1")],
                                  "game_id string, game_date timestamp, api_team_id string")
    out = st.validate_picks(picks, games).select("pick_id", "copy_no", "status").collect()
    hot = sorted(r["copy_no"] for r in out if r["pick_id"] == 1)
    assert hot == list(range(1, 3001))
    assert all(r["copy_no"] == 1 for r in out if r["pick_id"] != 1)
    assert sum(r["status"] == "duplicate" for r in out) == 2999
