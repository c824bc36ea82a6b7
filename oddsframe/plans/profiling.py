"""Profiling jobs over the team-game and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsframe.operators import games as og
from oddsframe.operators import profile as pf
from oddsframe.sources.tables import load


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.feature_table(load(spark, tables_dir, "team_games"), load(spark, tables_dir, "line_ticks"),
                            load(spark, tables_dir, "teams"))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, date range, games and teams of the team-game table."""
    return pf.dataset_overview(load(spark, tables_dir, "team_games"))


def column_profile(spark: SparkSession, tables_dir: str, only_missing: bool = True) -> DataFrame:
    """Null count and share per team-game column, most missing first."""
    return pf.column_profile(load(spark, tables_dir, "team_games"), only_missing)


def outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average of each outcome label over team-game rows."""
    return pf.outcome_rates(load(spark, tables_dir, "team_games"))


def movement_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average line movement as seen on team rows."""
    return pf.movement_means(_features(spark, tables_dir))


def rate_by_year(spark: SparkSession, tables_dir: str, label: str = "this_team_covered") -> DataFrame:
    """Share of team rows that covered the spread per calendar year."""
    return pf.rate_by_year(load(spark, tables_dir, "team_games"), label)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among numeric feature-table columns."""
    return pf.correlation_matrix(_features(spark, tables_dir))


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each predictor's correlation with the spread-cover target."""
    return pf.target_correlation(_features(spark, tables_dir))
