"""Jobs over scored picks: strategy table, threshold reports, metrics and pick validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.operators import closing as cl
from oddsframe.operators import metrics as om
from oddsframe.operators import strategy as st
from oddsframe.operators.movement import movement_features
from oddsframe.operators.resample import roi_interval as _roi_interval
from oddsframe.operators.seasons import season_splits as _season_splits
from oddsframe.plans import output_dir, write_table
from oddsframe.sources.tables import load


def _strategy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.strategy_table(load(spark, tables_dir, "picks"), load(spark, tables_dir, "team_games"))


def strategy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pick joined to its game result and price, with payout, side and odds band."""
    return _strategy(spark, tables_dir)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and threshold: volume, coverage, hit rate and unit-stake return."""
    return st.threshold_sweep(_strategy(spark, tables_dir))


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold with the highest return on stake per model."""
    return st.best_threshold(st.threshold_sweep(_strategy(spark, tables_dir)))


def fixed_price_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep with every bet priced at -110."""
    return st.fixed_price_sweep(_strategy(spark, tables_dir))


def band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each threshold's bets over the ten odds bands."""
    return st.band_mix(_strategy(spark, tables_dir))


def win_rate_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate and count per odds band at each model's best threshold."""
    return st.win_rate_by_band(_strategy(spark, tables_dir))


def odds_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins of bet odds at each model's best threshold."""
    return st.odds_histogram(_strategy(spark, tables_dir))


def odds_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of bet odds per threshold."""
    return st.odds_box_stats(_strategy(spark, tables_dir))


def kelly_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kelly stake at each model's best threshold."""
    return st.kelly_recommendation(_strategy(spark, tables_dir))


def bet_sheet(spark: SparkSession, tables_dir: str, threshold: float | None = None, limit: int | None = None) -> DataFrame:
    """Ranked list of each model's qualifying bets."""
    return st.bet_sheet(_strategy(spark, tables_dir), threshold, limit)


def bet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each model's bets at its best threshold."""
    return st.bet_summary(_strategy(spark, tables_dir))


def side_performance(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Favourites versus underdogs among the listed bets."""
    return st.side_performance(st.bet_sheet(_strategy(spark, tables_dir), None, limit))


def odds_band_coarse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and win rates per coarse favourite/underdog group."""
    return st.odds_band_coarse(_strategy(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True versus predicted win labels per model."""
    return om.confusion_matrix(_strategy(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and model."""
    return om.classification_report(_strategy(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each model's probabilities."""
    return om.roc_auc(_strategy(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model."""
    return om.roc_curve(_strategy(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per model."""
    return om.pr_curve(_strategy(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by AUC with accuracy, in long form."""
    return om.model_leaderboard(_strategy(spark, tables_dir))


def validate_picks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every incoming pick; accepted and quarantined picks are written apart."""
    checked = st.validate_picks(load(spark, tables_dir, "picks"), load(spark, tables_dir, "team_games"))
    base = output_dir(spark, out_dir, "validate_picks")
    written = write_table(checked, f"{base}/checked_picks", partition_by=["status"])
    return written.select("pick_id", "copy_no", "status")


def backtest_strategy_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole strategy analysis for scored picks, per model: sweep, best threshold, Kelly sizing,
    bet sheet and a quarter-Kelly bankroll simulation of each model's bets at its best threshold.

    Every report is written; the returned table has one row per model joining the
    best threshold, the Kelly recommendation and the simulated bankroll result.
    """
    from pyspark.sql import functions as F

    from oddsframe.operators import ledger as lg
    base = output_dir(spark, out_dir, "backtest_strategy_run")
    strategy = write_table(_strategy(spark, tables_dir), f"{base}/strategy")
    sweep = write_table(st.threshold_sweep(strategy), f"{base}/threshold_sweep")
    best = st.best_threshold(sweep)
    write_table(st.bet_sheet(strategy), f"{base}/bet_sheet")
    kelly = write_table(st.kelly_recommendation(strategy), f"{base}/kelly_recommendation")
    chosen = best.select("model", "threshold")
    bets = st.bets_at(strategy, chosen).withColumn("portfolio", F.col("model"))
    ledger = write_table(lg.run_ledgers(bets, {"kelly_0.25": ("kelly", 0.25)}), f"{base}/ledger")
    summary = lg.ledger_summary(ledger).withColumnRenamed("portfolio", "model").drop("plan")
    out = (best.join(kelly.select("model", "win_rate", "mean_payout", "full_kelly", "quarter_kelly"), on="model", how="left")
           .join(summary.select("model", F.col("bets").alias("ledger_bets"), "final_bankroll", "bankroll_roi_pct"),
                 on="model", how="left"))
    return write_table(out, f"{base}/summary")


def _closing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = cl.game_lines(load(spark, tables_dir, "line_ticks"), load(spark, tables_dir, "team_games"))
    return cl.closing_line_value(_strategy(spark, tables_dir), lines)


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pick: the quoted moneyline against the backed side's closing line, as implied probabilities."""
    return _closing_values(spark, tables_dir)


def portfolio_clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: mean closing-line edge and the share of picks priced better than the close."""
    return cl.portfolio_clv(_closing_values(spark, tables_dir))


def market_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly return of blindly backing each side of the moneyline, spread and total: what a model must beat."""
    return st.market_returns(load(spark, tables_dir, "team_games"))


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model's probabilities match observed win rates, next to those the prices imply."""
    return st.probability_calibration(_strategy(spark, tables_dir))


def strategy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three betting strategies per model: every favoured team, very likely winners only, and against the market's move."""
    return st.strategy_comparison(_strategy(spark, tables_dir), load(spark, tables_dir, "team_games"),
                                  movement_features(load(spark, tables_dir, "line_ticks")))


def roi_interval(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each model's return at every threshold with its 95% interval; picks on one game win and lose together."""
    return _roi_interval(_strategy(spark, tables_dir), seed=seed)


def placed_price_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every settled pick at the price on offer when it was placed, next to the table's quoted price.

    The return of each model at both prices, over the picks that have both, is written as ``returns``.
    """
    base = output_dir(spark, out_dir, "placed_price_backtest")
    strategy = write_table(_strategy(spark, tables_dir), f"{base}/strategy")
    picks = write_table(cl.placed_prices(strategy, load(spark, tables_dir, "team_games"), load(spark, tables_dir, "line_ticks")), f"{base}/picks")
    both = picks.where("quoted_profit is not null and placed_profit is not null").groupBy("model")
    write_table(both.agg(F.count("*").alias("bets"), (100 * F.avg("quoted_profit")).alias("quoted_roi_pct"),
                         (100 * F.avg("placed_profit")).alias("placed_roi_pct")), f"{base}/returns")
    return picks


def season_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of each model's bets and the error of the lines by season phase: lines are less exact at some times of a season."""
    return _season_splits(_strategy(spark, tables_dir), load(spark, tables_dir, "team_games"), load(spark, tables_dir, "season_phases"))
