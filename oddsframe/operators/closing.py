"""Closing lines: late ticks per game and how each pick's price compares with the close.

A game's closing line is its last quoted price at or before kickoff.  Feeds keep
ticking after kickoff, and those late ticks move the last observed price that the
movement features take as the end of a game's history; :func:`late_tick_share`
measures how many ticks and how much price drift they add.  :func:`closing_line_value`
compares the moneyline a pick was priced at with the closing line of the backed
side: consistently beating the close is evidence of skill that a short run of
wins or losses can hide.

Ticks are ordered per game by ``(lineDate, tick_seq)`` with a null time first.  A
tick is late when its time is after the game's kickoff; a tick without a time is
not late (it sorts before every timed tick).  A game without a known kickoff has
no late count and no closing line.

The ticks are first reduced to one row per (game, minute) - the minute's tick
count and its last tick - by a partially aggregated ``groupBy``, so a heavily
traded game spreads over many tasks and the join to kickoff times sees the
reduced rows only.  Kickoff times and per-game lines are one row per game; they
are broadcast when their row count is confirmed small and joined by a shuffle
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import odds as fo
from oddsframe.operators.asof import last_known
from oddsframe.operators.games import unique_games
from oddsframe.operators.joins import broadcast_if_small


def _time_key(col: str = "lineDate"):
    """Ascending order of tick times with a null time first, as a non-null struct."""
    return F.struct(F.col(col).isNotNull().alias("has_time"), F.col(col).alias("time"))


def game_lines(ticks: DataFrame, team_games: DataFrame) -> DataFrame:
    """Per game with ticks: home and away team, kickoff, tick counts, last prices and closing prices."""
    minutes = (ticks.groupBy("game_id", "lineDate")
               .agg(F.count(F.lit(1)).alias("n"),
                    # Ticks sharing a tick_seq are copies, so the last tick of the minute is well defined.
                    F.max_by(F.struct("homeOdds", "awayOdds"), F.col("tick_seq")).alias("last")))
    games = broadcast_if_small(unique_games(team_games).select(
        "game_id", F.col("game_date").alias("kickoff"), "home_team_id", "away_team_id"))
    timed = minutes.join(games, on="game_id", how="left")
    before = F.col("kickoff").isNotNull() & ~F.coalesce(F.col("lineDate") > F.col("kickoff"), F.lit(False))
    per_game = timed.groupBy("game_id").agg(
        F.max("kickoff").alias("kickoff"),
        F.max("home_team_id").alias("home_team_id"),
        F.max("away_team_id").alias("away_team_id"),
        F.sum("n").alias("n_ticks"),
        F.sum(F.when(F.col("lineDate") > F.col("kickoff"), F.col("n")).otherwise(F.lit(0))).alias("_late"),
        F.max_by("last", _time_key()).alias("_last"),
        F.max_by("last", F.when(before, _time_key())).alias("_close"))
    return per_game.select(
        "game_id", "home_team_id", "away_team_id", "kickoff", F.col("n_ticks").cast("long").alias("n_ticks"),
        F.when(F.col("kickoff").isNotNull(), F.col("_late")).cast("long").alias("late_ticks"),
        F.col("_last.homeOdds").alias("last_home_odds"), F.col("_last.awayOdds").alias("last_away_odds"),
        F.col("_close.homeOdds").alias("closing_home_odds"), F.col("_close.awayOdds").alias("closing_away_odds"))


def late_tick_share(ticks: DataFrame, team_games: DataFrame) -> DataFrame:
    """Per game: share of ticks after kickoff and the drift they add to the last home and away prices."""
    lines = game_lines(ticks, team_games)
    return lines.select(
        "game_id", "kickoff", "n_ticks", "late_ticks",
        (F.col("late_ticks") / F.col("n_ticks")).alias("late_share"),
        "closing_home_odds", "last_home_odds",
        (F.col("last_home_odds") - F.col("closing_home_odds")).alias("home_late_drift"),
        "closing_away_odds", "last_away_odds",
        (F.col("last_away_odds") - F.col("closing_away_odds")).alias("away_late_drift"))


def closing_line_value(strategy: DataFrame, lines: DataFrame) -> DataFrame:
    """Per pick: quoted and closing moneyline of the backed side, their implied probabilities and the edge.

    ``clv_edge`` is the closing implied probability minus the quoted one: positive
    when the pick was priced better than the close.  Picks whose game has no
    ticks keep a null side and close; picks whose game has no kickoff, or whose
    team is neither home nor away, keep a null close.
    """
    side_lines = broadcast_if_small(lines.select("game_id", "home_team_id", "away_team_id",
                                                 "closing_home_odds", "closing_away_odds"))
    j = strategy.join(side_lines, on="game_id", how="left")
    side = (F.when(F.col("team_id") == F.col("home_team_id"), F.lit("home"))
            .when(F.col("team_id") == F.col("away_team_id"), F.lit("away")))
    closing = (F.when(side == "home", F.col("closing_home_odds"))
               .when(side == "away", F.col("closing_away_odds")))
    quoted_p = fo.implied_probability(F.col("moneyline_odds"))
    closing_p = fo.implied_probability(closing)
    return j.select("pick_id", "portfolio", "model", "game_id", "team_id", side.alias("side"),
                    F.col("moneyline_odds").alias("quoted_odds"), closing.alias("closing_odds"),
                    quoted_p.alias("quoted_implied"), closing_p.alias("closing_implied"),
                    (closing_p - quoted_p).alias("clv_edge"))


def portfolio_clv(clv: DataFrame) -> DataFrame:
    """Per portfolio: picks, picks with a closing price, mean edge and the share of picks that beat the close."""
    edge = F.col("clv_edge")
    return clv.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count(edge).alias("n_priced"),
        F.avg(edge).alias("mean_edge"),
        (F.lit(100.0) * F.avg(F.when(edge.isNotNull(), (edge > 0).cast("double")))).alias("beat_close_pct"))


def placed_prices(strategy: DataFrame, team_games: DataFrame, ticks: DataFrame) -> DataFrame:
    """Profit of one unit on every settled pick at its quoted price, and at the last price offered when it was placed."""
    side = team_games.groupBy("game_id", F.col("api_team_id").alias("team_id")).agg(
        # Strategy rows only match teams with a single distinct row, so the maximum is that row's value.
        F.max("is_home").alias("home"), F.max("is_away").alias("away"))
    picks = strategy.where("actual_outcome is not null").join(side, ["game_id", "team_id"], "left")

    def offer(column: str) -> Column:
        return F.when(F.col(column) != 0, F.struct("lineDate", "tick_seq", F.col(column).alias("odds")))

    offers = last_known(picks, ticks, "game_id", "placed_at", "lineDate", {"home_offer": offer("homeOdds"), "away_offer": offer("awayOdds")})
    own = F.when(F.col("home") == 1, F.col("home_offer")).when(F.col("away") == 1, F.col("away_offer"))
    priced = picks.join(offers, ["game_id", "placed_at"], "left").withColumn("offer", own)

    def profit(odds: Column) -> Column:
        payout = fo.payout_multiplier(odds)
        return F.when(payout.isNotNull(), fo.unit_profit(F.col("actual_outcome"), payout))

    quoted, placed = F.col("moneyline_odds"), F.col("offer.odds")
    return priced.select("pick_id", "model", quoted.alias("quoted_odds"), placed.alias("placed_odds"), F.col("offer.lineDate").alias("priced_at"),
                         profit(quoted).alias("quoted_profit"), profit(placed).alias("placed_profit"))
