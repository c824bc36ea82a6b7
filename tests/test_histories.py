"""Prices at the time of a bet, versions over repeated crawls, and exports that read back unchanged."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oddsframe.operators.asof import last_known
from oddsframe.plans import betting


def test_last_known_with_one_game_holding_most_ticks(spark):
    rng = np.random.default_rng(4)
    start = pd.Timestamp("2024-01-01")
    ticks = pd.DataFrame({"game": np.where(rng.random(3000) < 0.8, "hot", rng.choice(["a", "b", "c"], 3000)),
                          "at": start + pd.to_timedelta(rng.integers(0, 3 * 24 * 60, 3000), "min"), "seq": np.arange(3000),
                          "price": rng.choice([np.nan, 0.0, 100.0, -120.0], 3000, p=[0.2, 0.1, 0.35, 0.35])})
    asked = pd.DataFrame({"game": rng.choice(["hot", "a", "b", "c", "none"], 400),
                          "when": start + pd.to_timedelta(rng.integers(-600, 5 * 24 * 60, 400) * 60 + 1, "s")})
    asked.loc[:50, "when"] = ticks["at"][:51]  # exactly at a tick
    known = spark.createDataFrame(ticks).replace(float("nan"), None)
    state = F.when(F.col("price") != 0, F.struct("at", "seq", "price"))
    got = last_known(spark.createDataFrame(asked), known.union(known.limit(100)), "game", "when", "at", {"last": state}).collect()
    usable = ticks[ticks.price.notna() & (ticks.price != 0)]
    assert len(got) == len(asked.drop_duplicates())
    for r in got:
        before = usable[(usable.game == r["game"]) & (usable["at"] <= r["when"])].sort_values(["at", "seq"])
        assert (None if r["last"] is None else r["last"]["seq"]) == (before.seq.iloc[-1] if len(before) else None)


def test_last_known_deals_the_ticks_once(spark):
    known = spark.range(3000).selectExpr("id % 7 as game", "timestamp_seconds(id * 60) as at", "id as price")
    asked = spark.range(500).selectExpr("id % 7 as game", "timestamp_seconds(id * 400) as when")
    got = last_known(asked, known, "game", "when", "at", {"last": F.struct("at", "price")})
    assert len(got.collect()) == 500
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") == 1 + plan.count("ReusedExchange") == 2


def test_picks_at_the_price_when_placed(spark, sf001, tmp_path):
    got = betting.placed_price_backtest(spark, sf001, str(tmp_path)).toPandas().set_index("pick_id")
    read = lambda name: pd.read_parquet(f"{sf001}/{name}.parquet")
    strategy = spark.read.parquet(str(tmp_path / "strategy")).where("actual_outcome is not null").toPandas()
    assert len(got) == len(strategy) and got.index.is_unique
    games = read("team_games").drop_duplicates(["game_id", "api_team_id"]).set_index(["game_id", "api_team_id"])
    ticks = read("line_ticks").sort_values(["lineDate", "tick_seq"])
    ticks["lineDate"] = ticks.lineDate.dt.tz_localize(None)
    ticks = {k: g for k, g in ticks.groupby("game_id")}
    for r in strategy.sample(300, random_state=1).itertuples():
        side = games.loc[(r.game_id, r.team_id)]
        column = "homeOdds" if side.is_home == 1 else "awayOdds" if side.is_away == 1 else None
        want = None
        if column and r.game_id in ticks:
            own = ticks[r.game_id]
            own = own[(own.lineDate <= r.placed_at) & own[column].notna() & (own[column] != 0)]
            want = own[column].iloc[-1] if len(own) else None
        found = got.loc[r.pick_id]
        assert (want is None and pd.isna(found.placed_odds)) or found.placed_odds == want
        if want is not None:
            assert np.isclose(found.placed_profit, (want / 100 if want > 0 else -100 / want) if r.actual_outcome == 1 else -1)
    returns = spark.read.parquet(str(tmp_path / "returns")).toPandas().set_index("model")
    both = got.dropna(subset=["quoted_profit", "placed_profit"]).groupby("model")
    np.testing.assert_allclose(returns.placed_roi_pct.sort_index(), 100 * both.placed_profit.mean().sort_index())


def as_rows(df):
    return sorted(repr(tuple(None if pd.isna(v) else v for v in r)) for r in df.toPandas().astype(object).itertuples(index=False))
