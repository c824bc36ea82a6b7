"""Line-movement features on worked price sequences."""

import datetime as dt

import pytest

from oddsframe.operators.movement import movement_features

CASES = {
    "g1": [-110, -120, -115, -130],
    "g2": [100, 110, 105],
    "g3": [100, 110, 110, 100],
    "g4": [0, 120],
    "g5": [None, 100, 120],
    "g6": [150],
}
EXPECTED = {  # change, fractional change, sample deviation, reversals (circular)
    "g1": (-20, 0.181818, 8.539126, 2),
    "g2": (5, 0.05, 5.0, 2),
    "g3": (0, 0.0, 5.773503, 1),
    "g4": (120, 0.0, 84.852814, 0),
    "g5": (None, None, 14.142136, 0),
}


@pytest.fixture(scope="module")
def features(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for game, prices in CASES.items():
        for i, p in enumerate(prices):
            # Equal times are ordered by the sequence number.
            rows.append((game, base + dt.timedelta(minutes=i // 2), None if p is None else float(-p),
                         None if p is None else float(p), i))
    df = spark.createDataFrame(rows, "game_id string, lineDate timestamp, awayOdds double, homeOdds double, tick_seq long")
    return {r["game_id"]: r for r in movement_features(df).collect()}


def test_single_tick_game_has_no_row(features):
    assert "g6" not in features and len(features) == 5


@pytest.mark.parametrize("game", sorted(EXPECTED))
def test_worked_case(features, game):
    change, pct, std, rev = EXPECTED[game]
    r = features[game]
    if change is None:
        assert r["home_odds_change"] is None and r["home_odds_pct_change"] is None
    else:
        assert r["home_odds_change"] == pytest.approx(change)
        assert r["home_odds_pct_change"] == pytest.approx(pct, abs=1e-6)
    assert r["home_odds_std"] == pytest.approx(std, abs=1e-6)
    assert r["home_direction_changes"] == rev
    assert r["movement_count"] == len(CASES[game])
