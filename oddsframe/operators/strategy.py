"""Betting-strategy analysis over scored picks: sweeps, bands, sizing and bet lists.

Every report that describes "the bets at or above a probability threshold" is
computed from one pre-aggregated *bet distribution*: per model, threshold level
(how many of the sorted thresholds a pick meets), quoted odds and outcome, the
number of bets.  Profit per bet depends only on odds and outcome, so every
count, sum, share, band and quantile of a threshold's bets follows from it.
The raw picks are scanned and shuffled once; only the small distribution is
fanned out over thresholds (by ``explode``, never by joining rows to rows).
Quantiles use weighted prefix counts over the distinct odds of a group, whose
number is bounded by the odds grid, not by the number of picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.functions import odds as fo
from oddsframe.operators.joins import broadcast_if_small
from oddsframe.operators.segmented import row_index, running_sum
from oddsframe.session import work_dir

DEFAULT_THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75)
BREAK_EVEN_PCT = 100.0 * 110.0 / 210.0


# --------------------------------------------------------------------------- strategy rows

def matched_results(team_games: DataFrame) -> DataFrame:
    """Per (game_id, api_team_id): the result columns when exactly one distinct row exists.

    ``min`` and ``max`` of the whole row as a struct are partially aggregated;
    they are equal exactly when the key has one distinct row.
    """
    row = F.struct(*[F.col(c) for c in team_games.columns])
    agg = (team_games.groupBy("game_id", "api_team_id")
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return (agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select("game_id", F.col("api_team_id").alias("team_id"),
                    F.col("_lo.game_date").alias("game_date"),
                    F.col("_lo.moneyLineOdds").alias("moneyline_odds"),
                    F.col("_lo.api_team_won").cast("int").alias("actual_outcome")))


def distinct_picks(picks: DataFrame) -> DataFrame:
    """One row per pick id (rows sharing a pick id are exact copies)."""
    return picks.dropDuplicates(["pick_id"])


def strategy_table(picks: DataFrame, team_games: DataFrame) -> DataFrame:
    """Each distinct pick joined to its unique game result, with payout, side and odds band.

    The results are written first: their size then decides how they are joined, and a team
    that very many picks back can be split over tasks.
    """
    p = distinct_picks(picks)
    path = work_dir(picks.sparkSession, "matched_results")
    results = matched_results(team_games)
    results.write.parquet(path)
    res = picks.sparkSession.read.schema(results.schema).parquet(path)
    return priced(p.join(res, on=["game_id", "team_id"], how="inner"))


def priced(bets: DataFrame) -> DataFrame:
    """Strategy rows: bets with their quoted price, plus its payout, side and odds band."""
    o = F.col("moneyline_odds")
    band = fo.odds_band(o)
    return bets.select(
        "pick_id", "portfolio", "model", "game_id", "team_id", "placed_at", "game_date", "predicted_prob",
        o.alias("moneyline_odds"), "actual_outcome",
        fo.payout_multiplier(o).alias("payout_mult"),
        fo.is_favorite(o).alias("is_favorite"),
        band.alias("odds_band"),
        fo.odds_band_label(band).alias("odds_category"))


def settled_bets(strategy: DataFrame) -> Column:
    """Rows that can be settled as bets: known outcome and a usable price."""
    return F.col("payout_mult").isNotNull() & F.col("actual_outcome").isNotNull()


# --------------------------------------------------------------------------- bet distribution

def _level(prob: Column, thresholds: Sequence[float]) -> Column:
    """How many of the ascending thresholds the probability meets (0 for null)."""
    expr = F.lit(0)
    for t in thresholds:
        expr = expr + F.coalesce((prob >= F.lit(float(t))).cast("int"), F.lit(0))
    return expr


def strategy_cells(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                   group: str = "model") -> DataFrame:
    """One partially aggregated pass over strategy rows: counts per (group, level, odds, outcome, payout).

    ``level`` is the number of thresholds a settled bet meets (0 when none) and
    -1 for rows that cannot be settled, so per-group row totals and the bet
    distribution both come from this one reduction.
    """
    ts = sorted(float(t) for t in thresholds)
    level = F.when(settled_bets(strategy), _level(F.col("predicted_prob"), ts)).otherwise(F.lit(-1))
    return (strategy.select(group, level.alias("level"), "moneyline_odds", "actual_outcome", "payout_mult")
            .groupBy(group, "level", "moneyline_odds", "actual_outcome", "payout_mult")
            .agg(F.count(F.lit(1)).alias("n")))


def bet_distribution(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                     group: str = "model", cells: DataFrame | None = None) -> DataFrame:
    """Counts of settled bets per (group, level, odds, outcome); level >= 1 only."""
    c = cells if cells is not None else strategy_cells(strategy, thresholds, group)
    return c.where(F.col("level") >= 1)


def by_threshold(dist: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Fan each distribution cell out to every threshold it meets: adds ``threshold``."""
    ts = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in ts])
    return (dist.withColumn("_ti", F.explode(F.sequence(F.lit(1), F.col("level"))))
            .withColumn("threshold", F.element_at(arr, F.col("_ti")))
            .drop("_ti", "level"))


def weighted_quantiles(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                       probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles (position p * (N - 1)) of a value with integer weights."""
    keys = list(keys)
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    cells = (df.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
             .select("*", F.sum("_w").over(w_cum).alias("_cum"), F.sum("_w").over(w_all).alias("_tot")))
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_tot") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_frac")]
    out = cells.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in probs])


def _profit(outcome: Column, payout: Column) -> Column:
    return fo.unit_profit(outcome, payout)


def _sweep_aggs() -> list[Column]:
    n, o = F.col("n"), F.col("moneyline_odds")
    return [
        F.sum(n).alias("bets"),
        F.sum(F.when(F.col("actual_outcome") == 1, n).otherwise(0)).alias("wins"),
        F.sum(n * _profit(F.col("actual_outcome"), F.col("payout_mult"))).alias("profit_units"),
        F.sum(n * o).alias("_odds_sum"),
        F.sum(n * F.col("payout_mult")).alias("_payout_sum"),
        F.sum(F.when(o < 0, n).otherwise(0)).alias("favorites"),
        F.sum(F.when(o > 0, n).otherwise(0)).alias("underdogs"),
    ]


def threshold_totals(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                     group: str = "model", cells: DataFrame | None = None) -> DataFrame:
    """Per (group, threshold) with bets: counts, sums and odds quantiles used by the reports."""
    fanned = by_threshold(bet_distribution(strategy, thresholds, group, cells), thresholds)
    totals = fanned.groupBy(group, "threshold").agg(*_sweep_aggs())
    med = weighted_quantiles(fanned, [group, "threshold"], "moneyline_odds", "n", {"median_odds": 0.5})
    return totals.join(med, on=[group, "threshold"], how="left")


def threshold_sweep(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                    group: str = "model") -> DataFrame:
    """Per model and threshold: volume, coverage, hit rate and unit-stake return."""
    cells = strategy_cells(strategy, thresholds, group)
    totals = threshold_totals(strategy, thresholds, group, cells)
    rows = cells.groupBy(group).agg(F.sum("n").alias("_rows"))
    t = totals.join(rows, on=group, how="left")
    bets = F.col("bets").cast("double")
    win_rate = 100.0 * F.col("wins") / bets
    return t.select(
        group, F.col("threshold").cast("double").alias("threshold"), F.col("bets").cast("long").alias("bets"),
        (100.0 * bets / F.col("_rows")).alias("coverage_pct"),
        win_rate.alias("win_rate_pct"), win_rate.alias("accuracy_pct"),
        F.col("profit_units").cast("double").alias("profit_units"),
        (100.0 * F.col("profit_units") / bets).alias("roi_pct"),
        (F.col("_odds_sum") / bets).alias("avg_odds"),
        F.col("median_odds").cast("double").alias("median_odds"),
        (100.0 * F.col("favorites") / bets).alias("favorite_pct"),
        (100.0 * F.col("underdogs") / bets).alias("underdog_pct"))


def best_threshold(sweep: DataFrame, group: str = "model") -> DataFrame:
    """Per model, the sweep row with the highest ROI; ties go to the lowest threshold."""
    w = Window.partitionBy(group).orderBy(F.col("roi_pct").desc_nulls_last(), F.col("threshold").asc())
    return (sweep.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(group, "threshold", "bets", "win_rate_pct", "profit_units", "roi_pct"))


def fixed_price_sweep(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                      group: str = "model") -> DataFrame:
    """Sweep with every bet priced at -110: risk 110 to win 100."""
    ts = sorted(float(t) for t in thresholds)
    settled = strategy.where(F.col("actual_outcome").isNotNull())
    level = F.when(F.col("predicted_prob").isNotNull(), _level(F.col("predicted_prob"), ts))
    cells = (settled.select(group, level.alias("level"), "actual_outcome")
             .groupBy(group, "level", "actual_outcome").agg(F.count(F.lit(1)).alias("n")))
    arr = F.array(*[F.lit(t) for t in ts])
    fanned = cells.withColumn("_ti", F.explode(F.sequence(F.lit(1), F.lit(len(ts)))))
    is_bet = F.col("level") >= F.col("_ti")
    won = F.col("actual_outcome") == 1
    correct = (is_bet & won) | ((F.col("level") < F.col("_ti")) & ~won)
    agg = fanned.groupBy(group, "_ti").agg(
        F.sum(F.when(is_bet, F.col("n")).otherwise(0)).alias("bets"),
        F.sum(F.when(is_bet & won, F.col("n")).otherwise(0)).alias("wins"),
        F.sum(F.when(F.coalesce(correct, F.lit(False)), F.col("n")).otherwise(0)).alias("_correct"),
        F.sum("n").alias("_settled"))
    b = 100.0 / 110.0
    p = F.col("wins") / F.col("bets")
    profit = (100.0 * F.col("wins") - 110.0 * (F.col("bets") - F.col("wins"))) / 110.0
    win_rate = 100.0 * F.col("wins") / F.col("bets")
    return (agg.where(F.col("bets") > 0).select(
        group, F.element_at(arr, F.col("_ti")).alias("threshold"),
        F.col("bets").cast("long").alias("bets"), F.col("wins").cast("long").alias("wins"),
        win_rate.alias("win_rate_pct"),
        (100.0 * F.col("_correct") / F.col("_settled")).alias("accuracy_pct"),
        profit.alias("profit_units"), (100.0 * profit / F.col("bets")).alias("roi_pct"),
        (win_rate > F.lit(BREAK_EVEN_PCT)).alias("beats_breakeven"),
        ((F.lit(b) * p - (1.0 - p)) / F.lit(b)).alias("kelly")))


def band_mix(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Per (model, threshold) with bets, all ten bands: count and share of banded bets."""
    fanned = by_threshold(bet_distribution(strategy, thresholds, group), thresholds)
    fanned = fanned.withColumn("odds_band", fo.odds_band(F.col("moneyline_odds")))
    per_band = fanned.groupBy(group, "threshold").agg(
        F.sum("n").alias("_bets"),
        F.sum(F.when(F.col("odds_band").isNotNull(), F.col("n")).otherwise(0)).alias("_banded"),
        *[F.sum(F.when(F.col("odds_band") == i, F.col("n")).otherwise(0)).alias(f"_b{i}")
          for i in range(1, len(fo.ODDS_BANDS) + 1)])
    bands = F.array(*[F.struct(F.lit(i).alias("odds_band"), F.col(f"_b{i}").alias("n"))
                      for i in range(1, len(fo.ODDS_BANDS) + 1)])
    out = per_band.select(group, "threshold", "_banded", F.explode(bands).alias("b"))
    return out.select(
        group, F.col("threshold").cast("double").alias("threshold"), F.col("b.odds_band").alias("odds_band"),
        fo.odds_band_label(F.col("b.odds_band")).alias("odds_category"),
        F.col("b.n").cast("long").alias("n"),
        F.try_divide(F.col("b.n").cast("double"),
                     F.when(F.col("_banded") > 0, F.col("_banded").cast("double"))).alias("share"))


def _at_threshold(strategy: DataFrame, chosen: DataFrame, thresholds: Sequence[float], group: str) -> DataFrame:
    """Distribution cells of each model's bets at its chosen threshold (one threshold per model)."""
    fanned = by_threshold(bet_distribution(strategy, sorted(set(thresholds)), group), sorted(set(thresholds)))
    return fanned.join(chosen.select(group, "threshold"), on=[group, "threshold"], how="inner")


def chosen_thresholds(strategy: DataFrame, threshold: float | None, thresholds: Sequence[float],
                      group: str = "model") -> tuple[DataFrame, tuple[float, ...]]:
    """Either a fixed threshold for every model or each model's best threshold."""
    if threshold is None:
        best = best_threshold(threshold_sweep(strategy, thresholds, group), group)
        return best.select(group, "threshold"), tuple(thresholds)
    models = strategy.select(group).distinct()
    return models.withColumn("threshold", F.lit(float(threshold))), tuple(sorted(set(thresholds) | {float(threshold)}))


def win_rate_by_band(strategy: DataFrame, threshold: float | None = None,
                     thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Win rate and count per odds band at one threshold (default: each model's best)."""
    chosen, ts = chosen_thresholds(strategy, threshold, thresholds, group)
    cells = _at_threshold(strategy, chosen, ts, group).withColumn("odds_band", fo.odds_band(F.col("moneyline_odds")))
    nb = len(fo.ODDS_BANDS)
    per = cells.groupBy(group).agg(
        *[F.sum(F.when(F.col("odds_band") == i, F.col("n")).otherwise(0)).alias(f"_n{i}") for i in range(1, nb + 1)],
        *[F.sum(F.when((F.col("odds_band") == i) & (F.col("actual_outcome") == 1), F.col("n")).otherwise(0))
          .alias(f"_w{i}") for i in range(1, nb + 1)])
    full = chosen.select(group).join(per, on=group, how="left")
    arr = F.array(*[F.struct(F.lit(i).alias("odds_band"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("n"),
                             F.coalesce(F.col(f"_w{i}"), F.lit(0)).alias("w")) for i in range(1, nb + 1)])
    out = full.select(group, F.explode(arr).alias("b"))
    return out.select(group, F.col("b.odds_band").alias("odds_band"),
                      fo.odds_band_label(F.col("b.odds_band")).alias("odds_category"),
                      F.col("b.n").cast("long").alias("n"),
                      F.try_divide(F.col("b.w").cast("double"),
                                   F.when(F.col("b.n") > 0, F.col("b.n").cast("double"))).alias("win_rate"))


def odds_histogram(strategy: DataFrame, threshold: float | None = None, bins: int = 20,
                   thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Equal-width histogram of bet odds per model at one threshold; the last bin holds the maximum."""
    chosen, ts = chosen_thresholds(strategy, threshold, thresholds, group)
    cells = _at_threshold(strategy, chosen, ts, group)
    rng = cells.groupBy(group).agg(F.min("moneyline_odds").alias("_mn"), F.max("moneyline_odds").alias("_mx"))
    rng = rng.select(group,
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * width)

    x = F.col("moneyline_odds")
    raw = F.least(F.greatest(F.floor((x - F.col("_lo")) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    adj = (F.when(x < edge(raw), raw - 1)
           .when((x >= edge(raw + 1)) & (raw < bins - 1), raw + 1)
           .otherwise(raw))
    counted = (cells.join(rng, on=group, how="inner").select(group, (adj + 1).alias("bin"), "n")
               .groupBy(group, "bin").agg(F.sum("n").alias("n")))
    grid = rng.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counted, on=[group, "bin"], how="left")
    i = F.col("bin")
    return out.select(group, i.cast("int").alias("bin"), edge(i - 1).alias("lo"), edge(i).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def odds_box_stats(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                   group: str = "model") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of bet odds per (model, threshold)."""
    fanned = by_threshold(bet_distribution(strategy, thresholds, group), thresholds)
    q = weighted_quantiles(fanned, [group, "threshold"], "moneyline_odds", "n",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = fanned.join(q, on=[group, "threshold"], how="inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("moneyline_odds")
    agg = j.groupBy(group, "threshold", "q1", "median", "q3").agg(
        F.sum("n").alias("n"),
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"))
    outl = j.join(agg.select(group, "threshold", "whisker_low", "whisker_high"), on=[group, "threshold"])
    outl = outl.groupBy(group, "threshold").agg(
        F.sum(F.when((x < F.col("whisker_low")) | (x > F.col("whisker_high")), F.col("n")).otherwise(0))
        .alias("n_outliers"))
    out = agg.join(outl, on=[group, "threshold"], how="left")
    return out.select(group, F.col("threshold").cast("double").alias("threshold"), F.col("n").cast("long").alias("n"),
                      "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def kelly_recommendation(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                         group: str = "model") -> DataFrame:
    """Kelly stake at each model's best threshold from its win rate and mean payout (not clamped)."""
    sweep = threshold_sweep(strategy, thresholds, group)
    best = best_threshold(sweep, group)
    totals = threshold_totals(strategy, thresholds, group)
    j = (best.select(group, "threshold").join(totals, on=[group, "threshold"], how="inner")
         .join(sweep.select(group, "threshold", "coverage_pct", "roi_pct"), on=[group, "threshold"], how="inner"))
    p = F.col("wins") / F.col("bets")
    b = F.col("_payout_sum") / F.col("bets")
    full = fo.kelly_fraction(p, b)
    return j.select(group, F.col("threshold").cast("double").alias("threshold"), p.alias("win_rate"),
                    b.alias("mean_payout"), full.alias("full_kelly"), (full / 4.0).alias("quarter_kelly"),
                    "coverage_pct", "roi_pct")


def bets_at(strategy: DataFrame, chosen: DataFrame, group: str = "model") -> DataFrame:
    """Settled strategy rows at or above each model's chosen threshold."""
    s = strategy.where(settled_bets(strategy))
    j = s.join(broadcast_if_small(chosen.select(group, F.col("threshold").alias("_t"))), on=group, how="inner")
    return j.where(F.col("predicted_prob") >= F.col("_t")).withColumnRenamed("_t", "threshold")


def bet_sheet(strategy: DataFrame, threshold: float | None = None, limit: int | None = None,
              thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Ranked bets per model, most confident first (ties by pick id), with side and profit.

    The rank is an exact running count computed by range chunks, so a model with
    most of the picks is numbered in parallel.
    """
    chosen, _ = chosen_thresholds(strategy, threshold, thresholds, group)
    bets = bets_at(strategy, chosen, group)
    ranked = running_sum(bets, [group], [F.col("predicted_prob").desc(), F.col("pick_id").asc()],
                         {"rank": F.lit(1).cast("long")})
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= int(limit))
    payout = F.col("payout_mult")
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "pick_id", "game_id", "team_id",
                         "predicted_prob", "moneyline_odds", fo.favorite_side(F.col("moneyline_odds")).alias("side"),
                         "actual_outcome", payout.alias("payout_mult"),
                         fo.unit_profit(F.col("actual_outcome"), payout).alias("profit"))


def bet_odds(strategy: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Every bet of each threshold with its odds, by rising odds within model and threshold."""
    ts = sorted(float(t) for t in thresholds)
    level = F.when(settled_bets(strategy), _level(F.col("predicted_prob"), ts)).otherwise(F.lit(0))
    met = strategy.select(group, level.alias("level"), "pick_id", "moneyline_odds", "actual_outcome").where("level > 0")
    return by_threshold(met, ts).select(group, "threshold", "moneyline_odds", "pick_id", "actual_outcome").orderBy(
        group, "threshold", "moneyline_odds", "pick_id")


def bet_summary(strategy: DataFrame, threshold: float | None = None,
                thresholds: Sequence[float] = DEFAULT_THRESHOLDS, group: str = "model") -> DataFrame:
    """Totals of each model's bets at one threshold (default its best), before any listing limit."""
    chosen, ts = chosen_thresholds(strategy, threshold, thresholds, group)
    cells = _at_threshold(strategy, chosen, ts, group)
    totals = cells.groupBy(group, "threshold").agg(*_sweep_aggs())
    med = weighted_quantiles(cells, [group, "threshold"], "moneyline_odds", "n", {"median_odds": 0.5})
    t = totals.join(med, on=[group, "threshold"], how="left")
    bets = F.col("bets").cast("double")
    return t.select(group, F.col("threshold").cast("double").alias("threshold"), F.col("bets").cast("long").alias("bets"),
                    F.col("wins").cast("long").alias("wins"), (100.0 * F.col("wins") / bets).alias("win_rate_pct"),
                    F.col("favorites").cast("long").alias("favorites"), F.col("underdogs").cast("long").alias("underdogs"),
                    (100.0 * F.col("favorites") / bets).alias("favorite_pct"),
                    (100.0 * F.col("underdogs") / bets).alias("underdog_pct"),
                    (F.col("_odds_sum") / bets).alias("avg_odds"), F.col("median_odds").cast("double").alias("median_odds"),
                    F.col("profit_units").cast("double").alias("profit_units"),
                    (100.0 * F.col("profit_units") / bets).alias("roi_pct"))


def side_performance(sheet: DataFrame, group: str = "model") -> DataFrame:
    """Unit-stake results of favourites versus underdogs among listed bets."""
    agg = sheet.groupBy(group, "side").agg(F.count(F.lit(1)).alias("bets"), F.avg("actual_outcome").alias("win_rate"),
                                           F.sum("profit").alias("profit_units"))
    return agg.select(group, "side", F.col("bets").cast("long").alias("bets"), "win_rate", "profit_units",
                      (100.0 * F.col("profit_units") / F.col("bets")).alias("roi_pct"))


def odds_band_coarse(strategy: DataFrame, group: str = "model") -> DataFrame:
    """Counts and win rates per coarse favourite/underdog group of the quoted odds."""
    s = strategy.where(F.col("moneyline_odds").isNotNull())
    agg = (s.select(group, fo.odds_band_coarse(F.col("moneyline_odds")).alias("category"), "actual_outcome")
           .groupBy(group, "category").agg(F.count(F.lit(1)).alias("n"), F.avg("actual_outcome").alias("win_rate")))
    return agg.select(group, "category", F.col("n").cast("long").alias("n"), F.col("win_rate").cast("double"))


def validate_picks(picks: DataFrame, team_games: DataFrame) -> DataFrame:
    """Status of every pick row: duplicate, no_probability, unknown_game, unknown_team, late or ok.

    Rows sharing a pick id are exact copies, so which copy is numbered first does
    not matter; a generated id breaks their ties, which lets the skew-safe row
    index spread a pick with a huge number of copies over many tasks.
    """
    tagged = picks.withColumn("_tie", F.monotonically_increasing_id())
    numbered = (row_index(tagged, [F.col("_tie")], name="_copy", keys=["pick_id"])
                .withColumn("copy_no", F.col("_copy") + 1).drop("_copy", "_tie"))
    games = team_games.groupBy("game_id").agg(F.min("game_date").alias("_kickoff"))
    teams = team_games.select("game_id", F.col("api_team_id").alias("team_id")).distinct().withColumn("_known", F.lit(True))
    j = (numbered.join(games.withColumn("_game_known", F.lit(True)), on="game_id", how="left")
         .join(teams, on=["game_id", "team_id"], how="left"))
    p = F.col("predicted_prob")
    status = (F.when(F.col("copy_no") > 1, F.lit("duplicate"))
              .when(p.isNull() | (p < 0) | (p > 1) | F.isnan(p), F.lit("no_probability"))
              .when(F.col("_game_known").isNull(), F.lit("unknown_game"))
              .when(F.col("_known").isNull(), F.lit("unknown_team"))
              .when(F.coalesce(F.col("placed_at") > F.col("_kickoff"), F.lit(False)), F.lit("late"))
              .otherwise(F.lit("ok")))
    return j.select("pick_id", F.col("copy_no").cast("int").alias("copy_no"), status.alias("status"),
                    *[c for c in picks.columns if c != "pick_id"])


def market_returns(team_games: DataFrame) -> DataFrame:
    """Yearly unit-stake return of backing every favourite, underdog, over and under, with pushes refunded."""
    def bet(market: str, side: Column, price: Column, won: Column, push: Column) -> Column:
        return F.struct(F.lit(market).alias("market"), side.alias("side"), price.alias("price"), won.alias("won"),
                        F.coalesce(push, F.lit(False)).alias("push"))

    spread, result = F.col("spread"), F.col("totalResult")
    bets = [bet("moneyline", F.when(F.col("moneyLineOdds") < 0, "favorite").otherwise("underdog"), F.col("moneyLineOdds"),
                F.col("api_team_won"), F.lit(False)),
            bet("spread", F.when(spread < 0, "favorite").when(spread > 0, "underdog"), F.col("spreadOdds"),
                F.col("spreadWinner"), F.col("api_team_score") + spread == F.col("opponent_score"))]
    for side, price, mark in (("over", "overOdds", "O"), ("under", "underOdds", "U")):
        # A total belongs to the game, so only the home row bets on it.
        bets.append(bet("total", F.lit(side), F.when(F.col("is_home") == 1, F.col(price)),
                        F.when(result.isin("O", "U", "P"), result == mark), result == "P"))
    rows = team_games.distinct().where(F.col("game_date").isNotNull()).select(
        F.year("game_date").alias("year"), F.inline(F.array(*bets)))
    payout = fo.payout_multiplier(F.col("price"))
    placed = rows.where(F.col("side").isNotNull() & F.col("won").isNotNull() & payout.isNotNull())
    profit = F.when(F.col("push"), 0.0).when(F.col("won"), payout).otherwise(-1.0)
    out = placed.groupBy("year", "market", "side").agg(
        F.count("*").alias("bets"), F.count_if(F.col("won") & ~F.col("push")).alias("wins"),
        F.count_if("push").alias("pushes"), F.sum(profit).alias("profit_units"))
    return out.withColumn("roi_pct", 100.0 * F.col("profit_units") / F.col("bets"))


def probability_calibration(strategy: DataFrame, group: str = "model") -> DataFrame:
    """Per model and tenth of probability: predicted, market and observed win rates, and both Brier scores."""
    p, won = F.col("predicted_prob"), F.col("actual_outcome")
    market = 1.0 / (1.0 + F.col("payout_mult"))
    return strategy.where(settled_bets(strategy) & p.between(0.0, 1.0)).groupBy(
        group, _level(p, [k / 10 for k in range(1, 10)]).alias("bin")).agg(
        F.count("*").alias("n"), F.avg(p).alias("mean_prob"), F.avg(market).alias("mean_market_prob"),
        F.avg(won).alias("win_rate"), F.avg((won - p) * (won - p)).alias("brier"),
        F.avg((won - market) * (won - market)).alias("market_brier"))


def strategy_comparison(strategy: DataFrame, team_games: DataFrame, movement: DataFrame) -> DataFrame:
    """Per model: return of backing every favoured team, only very likely winners, and teams the market moved away from."""
    def own(column: str) -> Column:
        return F.when(F.col("home") == 1, F.col(column.format("home"))).when(F.col("away") == 1, F.col(column.format("away")))

    # Strategy rows only match teams with a single distinct row, so the maximum is that row's value.
    sides = team_games.groupBy("game_id", F.col("api_team_id").alias("team_id")).agg(
        F.max("is_home").alias("home"), F.max("is_away").alias("away"))
    moved = sides.join(movement, "game_id").where(fo.implied_probability(own("end_{}_odds")) < fo.implied_probability(own("start_{}_odds"))).select(
        "game_id", "team_id", F.lit(True).alias("moved_away"))
    used = F.array_compact(F.array(F.when(F.col("predicted_prob") >= 0.5, "standard"),
                                   F.when(F.col("predicted_prob") >= 0.75, "high_confidence"),
                                   F.when(F.col("moved_away"), "contrarian")))
    cells = strategy.where(settled_bets(strategy)).join(moved, ["game_id", "team_id"], "left").groupBy("model", used.alias("used")).agg(
        F.count("*").alias("n"), F.sum("actual_outcome").alias("wins"),
        F.sum(_profit(F.col("actual_outcome"), F.col("payout_mult"))).alias("profit"))
    out = cells.select("model", F.explode("used").alias("strategy"), "n", "wins", "profit").groupBy("model", "strategy").agg(
        F.sum("n").alias("bets"), F.sum("wins").alias("wins"), F.sum("profit").alias("profit_units"))
    return out.select("model", "strategy", "bets", (100.0 * F.col("wins") / F.col("bets")).alias("win_rate_pct"),
                      "profit_units", (100.0 * F.col("profit_units") / F.col("bets")).alias("roi_pct"))
