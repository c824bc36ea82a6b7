"""Line-movement features: how each game's moneyline moved from open to close.

Ticks are ordered per game by ``(lineDate, tick_seq)`` with a null time first.
For each side the features are the opening and closing price (nulls are not
skipped), their difference, that difference as a fraction of the opening price
(0 when it opens at 0), the sample deviation of the price levels, and the count
of direction reversals between adjacent price changes, plus one when the last
change opposes the first (the change sequence is treated as circular).

A heavily traded game can hold a large share of all ticks, so neighbours come
from :func:`ordered_neighbors` (range-chunked) and every other statistic is a
partially aggregated ``groupBy`` - no step puts a whole game into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.segmented import ordered_neighbors

SIDES = {"home": "homeOdds", "away": "awayOdds"}


def _side_aggs(side: str, col: str, circular: bool):
    x, p1, p2 = F.col(col), F.col(f"prev1_{col}"), F.col(f"prev2_{col}")
    is_first = ~F.col("_has_prev1")
    is_second = F.col("_has_prev1") & ~F.col("_has_prev2")
    is_last = ~F.col("_has_next1")
    reversal = F.col("_has_prev2") & (((p1 - p2) * (x - p1)) < 0)
    aggs = [
        F.max(F.when(is_first, x)).alias(f"start_{side}_odds"),
        F.max(F.when(is_last, x)).alias(f"end_{side}_odds"),
        F.stddev_samp(x).alias(f"{side}_odds_std"),
        F.count_if(F.coalesce(reversal, F.lit(False))).alias(f"_rev_{side}"),
    ]
    if circular:
        aggs += [
            F.max(F.when(is_second, x - p1)).alias(f"_first_delta_{side}"),
            F.max(F.when(is_last, x - p1)).alias(f"_last_delta_{side}"),
        ]
    return aggs


def movement_features(ticks: DataFrame, key: str = "game_id", order=("lineDate", "tick_seq"), min_ticks: int = 2,
                      circular: bool = True, partitions: int | None = None) -> DataFrame:
    """Thirteen movement features per game with at least ``min_ticks`` ticks (repeats count)."""
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    value_cols = list(SIDES.values())
    slim = ticks.select(key, *order, *value_cols)
    aggs = [F.count(F.lit(1)).alias("movement_count")]
    for side, col in SIDES.items():
        aggs += _side_aggs(side, col, circular)
    per_game = ordered_neighbors(slim, [key], order_cols, value_cols, lags=2, leads=1, partitions=partitions,
                                 then=lambda rows: rows.groupBy(key).agg(*aggs))
    per_game = per_game.where(F.col("movement_count") >= min_ticks)

    out = [F.col(key)]
    for side in SIDES:
        start, end = F.col(f"start_{side}_odds"), F.col(f"end_{side}_odds")
        change = end - start
        pct = F.when(start == 0, F.lit(0.0)).otherwise(F.try_divide(change, start))
        reversals = F.col(f"_rev_{side}")
        if circular:
            wrap = (F.col("movement_count") >= 3) & ((F.col(f"_first_delta_{side}") * F.col(f"_last_delta_{side}")) < 0)
            reversals = reversals + F.coalesce(wrap, F.lit(False)).cast("long")
        out += [start.alias(f"start_{side}_odds"), end.alias(f"end_{side}_odds"),
                change.alias(f"{side}_odds_change"), F.when(change.isNotNull(), pct).alias(f"{side}_odds_pct_change"),
                F.col(f"{side}_odds_std").alias(f"{side}_odds_std"),
                reversals.cast("long").alias(f"{side}_direction_changes")]
    out.append(F.col("movement_count").cast("long").alias("movement_count"))
    result = per_game.select(*out)
    return result.select(
        key, "start_home_odds", "end_home_odds", "start_away_odds", "end_away_odds", "home_odds_change",
        "away_odds_change", "home_odds_pct_change", "away_odds_pct_change", "home_odds_std", "away_odds_std",
        "home_direction_changes", "away_direction_changes", "movement_count")
