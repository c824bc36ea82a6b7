"""Expected margins from ratings, against a plain least-squares fit of every month."""

import numpy as np
import pandas as pd

from oddsframe.operators.ratings import fair_spreads


def plain_ratings(past):
    """Home advantage and ratings that minimise squared errors plus squared ratings, with one equation for each result."""
    teams = sorted({*past.home_team_id, *past.away_team_id})
    place = {t: k for k, t in enumerate(teams)}
    x = np.zeros((len(past) + len(teams), len(teams) + 1))
    for row, (home, away) in enumerate(zip(past.home_team_id, past.away_team_id)):
        x[row, place[home]] += 1
        x[row, place[away]] -= 1
        x[row, -1] = 1
    x[len(past):, :-1] = np.eye(len(teams))
    solved = np.linalg.lstsq(x, np.append(past.home_score - past.away_score, np.zeros(len(teams))), rcond=None)[0]
    return dict(zip(teams, solved)), solved[-1]


def test_expected_margins_equal_a_plain_fit(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        games = spark.read.parquet(f"{folder}/team_games.parquet")
        got = fair_spreads(games.union(games.limit(50))).toPandas().set_index("game_id")
        home = games.toPandas().sort_values("is_home", ascending=False, kind="stable")
        home = home[home.game_id.notna()]
        unclear = home[home.is_home == 1].drop_duplicates().game_id.value_counts()
        rows = home.drop_duplicates("game_id").dropna(subset=["game_date", "home_team_id", "away_team_id"])
        if folder == odd_dir:  # games with several home rows are decided by a rule that SQL checks elsewhere
            assert got.index.is_unique and np.isfinite(got.expected_margin).all()
            continue
        assert (unclear <= 1).all()
        rows["start"] = rows.game_date.dt.tz_localize(None).dt.to_period("M").dt.to_timestamp()
        rows["day"] = rows.game_date.dt.tz_localize(None)
        results, seen = rows.dropna(subset=["home_score", "away_score"]), 0
        for start, month in rows.groupby("start"):
            past = results[(results.day < start) & (results.day >= start - pd.Timedelta(days=365))]
            if past.empty:
                assert not set(month.game_id) & set(got.index)
                continue
            ratings, advantage = plain_ratings(past)
            for game in month.itertuples():
                row, seen = got.loc[game.game_id], seen + 1
                want = advantage + ratings.get(game.home_team_id, 0) - ratings.get(game.away_team_id, 0)
                assert row.n_results == len(past) and np.isclose(row.expected_margin, want)
                if game.is_home == 1:
                    assert row.line_margin == -game.spread or (np.isnan(row.line_margin) and np.isnan(game.spread))
        assert seen == len(got) > 100
