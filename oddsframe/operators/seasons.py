"""Results of each model's bets by season phase, with the error of the bookmaker's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import odds as fo
from oddsframe.operators.strategy import settled_bets

OFF_SEASON = "off-season"


def phases_of(times: DataFrame, phases: DataFrame, time: str = "game_date") -> DataFrame:
    """The phase that holds at each distinct time; times outside all phases are left out.

    Where phases overlap, the one that started last decides, then the smallest name.  Phases meet only the times of their own
    months, so neither side is compared with the whole of the other.
    """
    times = times.select(time).where(F.col(time).isNotNull()).distinct()
    first, last = times.agg(F.min(time), F.max(time)).first()
    held = phases.where(F.col("starts_at") <= F.lit(last)).where(F.col("ends_at").isNull() | (
        (F.col("ends_at") > F.col("starts_at")) & (F.col("ends_at") > F.lit(first))))
    months = F.sequence(F.trunc(F.greatest("starts_at", F.lit(first)), "MM"), F.trunc(F.least("ends_at", F.lit(last)), "MM"),
                        F.expr("interval 1 month"))
    held = held.select("phase", "starts_at", "ends_at", F.explode(months).alias("month"))
    inside = (F.col("starts_at") <= F.col(time)) & (F.col("ends_at").isNull() | (F.col(time) < F.col("ends_at")))
    found = times.withColumn("month", F.trunc(time, "MM")).join(held, "month").where(inside)
    return found.groupBy(time).agg(F.min_by("phase", F.struct(-F.unix_micros("starts_at"), "phase")).alias("phase"))


def season_splits(strategy: DataFrame, team_games: DataFrame, phases: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Bets, win rate, return and mean error of spread and total lines per season phase and model.

    Bets are added up per game before they meet lines and phases.  Games without a date or phase count as off-season.
    """
    bets = strategy.where(settled_bets(strategy) & (F.col("predicted_prob") >= threshold))
    games = bets.groupBy("model", "game_id", "team_id", "game_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("actual_outcome") == 1).alias("wins"),
        F.sum(fo.unit_profit(F.col("actual_outcome"), F.col("payout_mult"))).alias("profit"))
    # A team's game with bets has one distinct row, so any copy of it tells the lines.
    lines = team_games.groupBy("game_id", F.col("api_team_id").alias("team_id")).agg(
        F.min(F.abs(F.col("api_team_score") + F.col("spread") - F.col("opponent_score"))).alias("spread_miss"),
        F.min(F.abs(F.col("home_score") + F.col("away_score") - F.col("totalLine"))).alias("total_miss"))
    misses = [F.sum(F.col("n") * F.col(c)).alias(c) for c in ("spread_miss", "total_miss")]
    known = [F.sum(F.when(F.col(c).isNotNull(), F.col("n"))).alias(f"{c}_n") for c in ("spread_miss", "total_miss")]
    times = games.join(lines, ["game_id", "team_id"]).groupBy("model", "game_date").agg(
        *[F.sum(c).alias(c) for c in ("n", "wins", "profit")], *misses, *known)
    named = times.join(phases_of(team_games, phases), "game_date", "left")
    sums = [c for c in times.columns if c not in ("model", "game_date")]
    totals = named.groupBy(F.coalesce("phase", F.lit(OFF_SEASON)).alias("phase"), "model").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.select(
        "phase", "model", F.col("n").alias("bets"), (100.0 * F.col("wins") / F.col("n")).alias("win_rate_pct"),
        F.col("profit").alias("profit_units"), (100.0 * F.col("profit") / F.col("n")).alias("roi_pct"),
        (F.col("spread_miss") / F.col("spread_miss_n")).alias("spread_error"),
        (F.col("total_miss") / F.col("total_miss_n")).alias("total_error"))
