"""Team ratings from earlier results, and the margins they lead one to expect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.games import chosen_rows


def _rated(pairs: pd.DataFrame) -> pd.DataFrame:
    """Home advantage and team ratings of one month, by least squares with a penalty on the ratings' squares."""
    n, margin = pairs["n"].to_numpy(float), pairs["margin"].to_numpy(float)
    teams, places = np.unique(np.concatenate((pairs["home_team_id"], pairs["away_team_id"])).astype(str), return_inverse=True)
    home, away = places[:len(pairs)], places[len(pairs):]
    advantage = np.full(len(pairs), len(teams))
    normal, right = np.diag(np.append(np.ones(len(teams)), 0.0)), np.zeros(len(teams) + 1)
    terms = ((home, 1), (away, -1), (advantage, 1))
    for i, sign in terms:
        np.add.at(right, i, sign * margin)
        for j, other in terms:
            np.add.at(normal, (i, j), sign * other * n)
    solved = np.linalg.solve(normal, right)
    return pd.DataFrame({"month": pairs["month"].iloc[:1], "n_results": int(n.sum()), "advantage": solved[-1],
                         "ratings": [dict(zip(teams.tolist(), solved[:-1].tolist()))]})


def monthly_ratings(results: DataFrame, days: int = 365) -> DataFrame:
    """Ratings at the beginning of each month, from the results of the ``days`` before it.

    Results are added up per pair of teams first, so what one task rates is bounded by the number of teams in the league.
    """
    day = F.to_date("game_date")
    months = F.sequence(F.add_months(F.trunc(day, "MM"), 1), F.trunc(F.date_add(day, days), "MM"), F.expr("interval 1 month"))
    pairs = results.select("home_team_id", "away_team_id", (F.col("home_score") - F.col("away_score")).alias("margin"),
                           F.explode(months).alias("month"))
    pairs = pairs.groupBy("month", "home_team_id", "away_team_id").agg(F.count("*").alias("n"), F.sum("margin").alias("margin"))
    return pairs.groupBy("month").applyInPandas(_rated, "month date, n_results long, advantage double, ratings map<string, double>")


def fair_spreads(team_games: DataFrame, days: int = 365) -> DataFrame:
    """Expected margin of every game from the ratings at the beginning of its month, next to the line's and the real one.

    All margins are the home team's.  A team without results is rated 0; games of months without earlier results are left out.
    """
    games = chosen_rows(team_games).where("game_date is not null and home_team_id is not null and away_team_id is not null")
    ratings = monthly_ratings(games.where("home_score is not null and away_score is not null"), days)
    home, away = (F.coalesce(F.try_element_at("ratings", F.col(c)), F.lit(0.0)) for c in ("home_team_id", "away_team_id"))
    line = F.when(F.col("is_home") == 1, -F.col("spread")).when(F.col("is_away") == 1, F.col("spread"))
    return games.withColumn("month", F.trunc("game_date", "MM")).join(ratings, "month").select(
        "game_id", "game_date", "n_results", home.alias("home_rating"), away.alias("away_rating"),
        (F.col("advantage") + home - away).alias("expected_margin"), line.alias("line_margin"),
        (F.col("home_score") - F.col("away_score")).alias("margin"))
