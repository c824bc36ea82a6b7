"""Money tied up in bets that run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.operators.joins import broadcast_if_small
from oddsframe.operators.ledger import INITIAL_BANKROLL
from oddsframe.operators.segmented import running_sum

#: Amounts closer than this are the same money.
CENT_DUST = 1e-6


def money_over_time(bets: DataFrame) -> DataFrame:
    """Per (portfolio, plan) and time at which anything happens: open bets, their stakes, and profit settled so far.

    ``bets`` are ledger rows with ``placed_at`` and ``game_date``.  A bet is open from its placement until kickoff, when it
    settles; all that happens at one time happens together.  Bets without a kickoff time neither open nor settle.
    """
    opens = F.coalesce(F.col("placed_at") < F.col("game_date"), F.lit(False))
    staked = F.when(opens, F.col("bet_size")).otherwise(0.0)
    counted = (staked > 0).cast("long")
    moves = F.array(
        F.struct(F.when(opens, F.col("placed_at")).alias("at"), counted.alias("bets"), staked.alias("stake"), F.lit(0.0).alias("profit")),
        F.struct(F.col("game_date").alias("at"), (-counted).alias("bets"), (-staked).alias("stake"), F.col("profit").alias("profit")))
    changes = bets.select("portfolio", "plan", F.explode(moves).alias("m")).select("portfolio", "plan", "m.*").where("at is not null")
    changes = changes.groupBy("portfolio", "plan", "at").agg(*[F.sum(c).alias(c) for c in ("bets", "stake", "profit")])
    return running_sum(changes, ["portfolio", "plan"], ["at"], {
        "open_bets": F.col("bets"), "open_stake": F.col("stake"), "settled": F.col("profit")}).select(
        "portfolio", "plan", "at", "open_bets", "open_stake", "settled")


def open_stakes(bets: DataFrame, states: DataFrame, initial: float = INITIAL_BANKROLL) -> DataFrame:
    """Per ledger: its bets, most bets and money open at one time, when that was first so, and the least free money.

    ``states`` are the bets' :func:`money_over_time`, stored, as they are read twice.  Free money is what is left of the bankroll
    besides open stakes; below zero, the ledger could not have been paid for.
    """
    keys = ["portfolio", "plan"]
    peaks = states.groupBy(*keys).agg(
        F.max("open_bets").alias("peak_bets"), F.max("open_stake").alias("peak_stake"),
        F.min(F.lit(initial) + F.col("settled") - F.col("open_stake")).alias("free"))
    at = states.join(broadcast_if_small(peaks.select(*keys, "peak_stake")), keys).where(
        (F.col("peak_stake") > CENT_DUST) & (F.col("open_stake") > F.col("peak_stake") - CENT_DUST)).groupBy(*keys).agg(F.min("at").alias("peak_at"))
    ledgers = bets.groupBy(*keys).agg(F.count("*").alias("bets"))
    return ledgers.join(peaks, keys, "left").join(at, keys, "left").select(
        *keys, "bets", F.coalesce("peak_bets", F.lit(0)).cast("long").alias("peak_bets"),
        F.when(F.col("peak_stake") > CENT_DUST, F.col("peak_stake")).otherwise(0.0).alias("peak_stake"), "peak_at",
        F.least(F.lit(initial), F.col("free")).alias("lowest_free"))
