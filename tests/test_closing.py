"""Late ticks, closing lines and closing-line value on a small worked example."""

import datetime as dt

import pytest

from oddsframe import schemas
from oddsframe.functions import odds as fo
from oddsframe.operators import closing as cl
from oddsframe.operators import strategy as st

KICK = dt.datetime(2024, 9, 8, 17, 0)


def _t(minutes):
    return None if minutes is None else KICK + dt.timedelta(minutes=minutes)


def _game_row(**values):
    return tuple(values.get(f.name) for f in schemas.TEAM_GAMES.fields)


@pytest.fixture(scope="module")
def tables(spark):
    games = [
        # g1: home view and away view, kickoff known.
        _game_row(game_id="g1", game_date=KICK, api_team_id="A", is_home=1, is_away=0, moneyLineOdds=-150.0,
                  api_team_won=True, home_team_id="A", away_team_id="B"),
        _game_row(game_id="g1", game_date=KICK, api_team_id="B", is_home=0, is_away=1, moneyLineOdds=130.0,
                  api_team_won=False, home_team_id="A", away_team_id="B"),
        # g2: kickoff unknown.
        _game_row(game_id="g2", game_date=None, api_team_id="C", is_home=1, is_away=0, moneyLineOdds=-110.0,
                  api_team_won=False, home_team_id="C", away_team_id="D"),
        # g3: a row whose team is neither home nor away, priced at 0.
        _game_row(game_id="g3", game_date=KICK, api_team_id="X", is_home=0, is_away=0, moneyLineOdds=0.0,
                  api_team_won=False, home_team_id="E", away_team_id="F"),
    ]
    ticks = [  # game, minutes from kickoff (None: no time), seq, home, away
        ("g1", None, 0, -120.0, 100.0),
        ("g1", -60, 1, -130.0, 110.0),
        ("g1", -60, 2, -140.0, 120.0),
        ("g1", -60, 2, -140.0, 120.0),   # a copy of the previous tick
        ("g1", 0, 3, -160.0, 140.0),     # exactly at kickoff: not late
        ("g1", 30, 4, -300.0, 250.0),    # after kickoff
        ("g2", -10, 0, -105.0, -105.0),
        ("g3", 5, 0, -110.0, -110.0),    # only a late tick
        ("g9", -5, 0, 100.0, -120.0),    # a game missing from the team-game table
    ]
    tg = spark.createDataFrame(games, schemas.TEAM_GAMES)
    tk = spark.createDataFrame([(g, _t(m), s, h, a) for g, m, s, h, a in ticks],
                               "game_id string, lineDate timestamp, tick_seq long, homeOdds double, awayOdds double")
    return tg, tk


def test_late_tick_share(tables):
    tg, tk = tables
    rows = {r["game_id"]: r for r in cl.late_tick_share(tk, tg).collect()}
    assert set(rows) == {"g1", "g2", "g3", "g9"}
    g1 = rows["g1"]
    assert (g1["n_ticks"], g1["late_ticks"]) == (6, 1)
    assert g1["late_share"] == pytest.approx(1 / 6)
    assert (g1["closing_home_odds"], g1["last_home_odds"], g1["home_late_drift"]) == (-160.0, -300.0, -140.0)
    assert (g1["closing_away_odds"], g1["last_away_odds"], g1["away_late_drift"]) == (140.0, 250.0, 110.0)
    g2 = rows["g2"]
    assert g2["late_ticks"] is None and g2["closing_home_odds"] is None and g2["last_home_odds"] == -105.0
    g3 = rows["g3"]
    assert (g3["late_ticks"], g3["late_share"], g3["closing_home_odds"]) == (1, 1.0, None)
    assert rows["g9"]["kickoff"] is None and rows["g9"]["n_ticks"] == 1


def test_closing_line_value(spark, tables):
    tg, tk = tables
    picks = spark.createDataFrame(
        [(1, "p", "m", "g1", "A", KICK, 0.6), (2, "p", "m", "g1", "B", KICK, 0.4), (2, "p", "m", "g1", "B", KICK, 0.4),
         (3, "q", "m", "g2", "C", KICK, 0.5), (4, "q", "m", "g3", "X", KICK, 0.5)],
        schemas.PICKS)
    lines = cl.game_lines(tk, tg)
    rows = {r["pick_id"]: r for r in cl.closing_line_value(st.strategy_table(picks, tg), lines).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1]["side"], rows[1]["quoted_odds"], rows[1]["closing_odds"]) == ("home", -150.0, -160.0)
    assert rows[1]["clv_edge"] == pytest.approx(160 / 260 - 150 / 250)
    assert (rows[2]["side"], rows[2]["closing_odds"]) == ("away", 140.0)
    assert rows[2]["clv_edge"] == pytest.approx(100 / 240 - 100 / 230)
    assert rows[3]["side"] == "home" and rows[3]["closing_odds"] is None and rows[3]["clv_edge"] is None
    assert rows[4]["side"] is None and rows[4]["quoted_implied"] is None
    summary = {r["portfolio"]: r for r in cl.portfolio_clv(cl.closing_line_value(st.strategy_table(picks, tg), lines))
               .collect()}
    assert (summary["p"]["n_picks"], summary["p"]["n_priced"]) == (2, 2)
    assert summary["p"]["beat_close_pct"] == pytest.approx(50.0)
    assert (summary["q"]["n_picks"], summary["q"]["n_priced"], summary["q"]["mean_edge"]) == (2, 0, None)


def test_implied_probability(spark):
    df = spark.createDataFrame([(-300.0,), (100.0,), (250.0,), (0.0,), (None,)], "o double")
    got = [r[0] for r in df.select(fo.implied_probability("o")).collect()]
    assert got[:3] == [pytest.approx(0.75), pytest.approx(0.5), pytest.approx(100 / 350)]
    assert got[3:] == [None, None]
