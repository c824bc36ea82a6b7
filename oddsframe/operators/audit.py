"""Contradictions in the team-game table, found before its rows become labels or settle bets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns on which all rows of one game must agree.
GAME_COLUMNS = ("game_date", "home_team_id", "away_team_id", "home_score", "away_score")


def _row_problems() -> dict[str, Column]:
    """What can be wrong within a row; a comparison with a null finds nothing."""
    team, home, away = F.col("api_team_id"), F.col("home_team_id"), F.col("away_team_id")
    score, other = F.col("api_team_score"), F.col("opponent_score")
    total, line = F.col("home_score") + F.col("away_score"), F.col("totalLine")
    result = F.when(total > line, "O").when(total < line, "U").when(total == line, "P")
    return {
        "not_in_game": (team != home) & (team != away),
        "wrong_side": ((F.col("is_home") == 1) & (team != home)) | ((F.col("is_away") == 1) & (team != away)),
        "winner": F.col("api_team_won") != (score > other),
        "spread": F.col("spreadWinner") != (score + F.col("spread") > other),
        "total": F.upper("totalResult") != result,
    }


def with_problems(team_games: DataFrame) -> DataFrame:
    """The distinct rows with ``problems``, the names of all contradictions that a row takes part in."""
    rows = team_games.distinct()
    games = rows.groupBy("game_id").agg(F.coalesce(F.greatest(
        *[F.min(c) != F.max(c) for c in GAME_COLUMNS]), F.lit(False)).alias("_differs"))
    pairs = rows.groupBy("game_id", "api_team_id").agg((F.count("*") > 1).alias("_repeated"))
    checks = _row_problems() | {"repeated_pair": F.col("_repeated"), "game_differs": F.col("_differs")}
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in checks.items()]))
    return rows.join(pairs, ["game_id", "api_team_id"]).join(games, "game_id").select(*team_games.columns, found.alias("problems"))


def problem_counts(checked: DataFrame) -> DataFrame:
    """Per team's game and problem, the number of distinct rows that show it."""
    return checked.select("game_id", "api_team_id", F.explode("problems").alias("problem")).groupBy(
        "game_id", "api_team_id", "problem").agg(F.count("*").alias("n_rows"))
