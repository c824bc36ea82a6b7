"""Recent form of each team before every kickoff, as features that never see the game itself or later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _mean(values: Column) -> Column:
    known = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda s, v: s + v) / F.size(known))


def team_form(team_games: DataFrame, last: int = 5) -> DataFrame:
    """Per team's game: results of the team's ``last`` settled games with an earlier kickoff.

    Only pairs of game and team with one distinct row, a side and a kickoff time take part.  Games are
    first reduced to one row per team and kickoff time, so games at the same time never see each other.
    """
    row = F.struct(*team_games.columns)
    pairs = team_games.groupBy("game_id", "api_team_id").agg(F.min(row).alias("g"), F.max(row).alias("other"))
    rows = pairs.where(F.col("g").eqNullSafe(F.col("other"))).select("g.*").where(
        ((F.col("is_home") == 1) | (F.col("is_away") == 1)) & F.col("game_date").isNotNull())
    game = F.struct("game_date", "game_id", F.col("api_team_won").cast("double").alias("won"),
                    (F.col("api_team_score") - F.col("opponent_score")).alias("margin"),
                    F.col("spreadWinner").cast("double").alias("covered"))

    def latest(games: Column) -> Column:
        return F.slice(F.sort_array(games, asc=False), 1, last)

    times = rows.groupBy("api_team_id", "game_date").agg(
        latest(F.collect_list(F.when(F.col("api_team_won").isNotNull(), game))).alias("games"))
    # A time with a settled game adds one game at least, so the last few such times are enough.
    order = Window.partitionBy("api_team_id", F.size("games") > 0).orderBy("game_date")
    recent = times.withColumn("recent", F.when(F.size("games") > 0, latest(F.flatten(
        F.collect_list("games").over(order.rowsBetween(1 - last, 0))))))
    before = Window.partitionBy("api_team_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    form = recent.select("api_team_id", "game_date", F.coalesce(
        F.last("recent", ignorenulls=True).over(before), F.slice("games", 1, 0)).alias("prior"))
    rest = (F.unix_micros("game_date") - F.unix_micros(F.get("prior.game_date", F.lit(0)))) / 86_400_000_000
    return rows.select("game_id", "api_team_id", "game_date").join(form, ["api_team_id", "game_date"]).select(
        "game_id", "api_team_id", "game_date", F.size("prior").alias("prior_games"), _mean(F.col("prior.won")).alias("win_rate"),
        _mean(F.col("prior.margin")).alias("avg_margin"), _mean(F.col("prior.covered")).alias("cover_rate"), rest.alias("days_rest"))
