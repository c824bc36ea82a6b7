"""Jobs over the collected game tables: game rows, perspectives, movement, labels and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.operators import audit
from oddsframe.operators import closing as cl
from oddsframe.operators import games as og
from oddsframe.operators.form import team_form as _team_form
from oddsframe.operators.movement import movement_features as _movement_features
from oddsframe.operators.ratings import fair_spreads as _fair_spreads
from oddsframe.plans import output_dir, write_table
from oddsframe.sources.tables import load


def unique_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per game with the game-level result columns; writes the unique_games table."""
    df = og.unique_games(load(spark, tables_dir, "team_games"))
    return write_table(df, f"{output_dir(spark, out_dir, 'unique_games')}/unique_games")


def game_perspectives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-team view of each game; writes the game_perspectives table."""
    df = og.game_perspectives(load(spark, tables_dir, "team_games"))
    return write_table(df, f"{output_dir(spark, out_dir, 'game_perspectives')}/game_perspectives")


def movement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen line-movement features per game with at least two ticks."""
    return _movement_features(load(spark, tables_dir, "line_ticks"))


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven 0/1 outcome labels per team-game row."""
    return og.outcome_labels(load(spark, tables_dir, "team_games"))


def team_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own, home and away team names and abbreviations per team-game row."""
    return og.team_names(load(spark, tables_dir, "team_games"), load(spark, tables_dir, "teams"))


def feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 56-column modelling table; written as Parquet and exported as a headed CSV folder."""
    from oddsframe.sources.csvio import csv_export
    df = og.feature_table(load(spark, tables_dir, "team_games"), load(spark, tables_dir, "line_ticks"),
                          load(spark, tables_dir, "teams"))
    base = output_dir(spark, out_dir, "feature_table")
    written = write_table(df, f"{base}/feature_table")
    csv_export(written, f"{base}/feature_table_csv")
    return written


def games_with_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team-game row paired with every tick of its game."""
    return og.games_with_ticks(load(spark, tables_dir, "team_games"), load(spark, tables_dir, "line_ticks"))


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of table sizes, games and teams."""
    return og.collection_summary(load(spark, tables_dir, "teams"), load(spark, tables_dir, "team_games"),
                                 load(spark, tables_dir, "line_ticks"))


def provider_lookup(spark: SparkSession, tables_dir: str, provider_id: str = "1002") -> DataFrame:
    """Name of the bookmaker with the given id."""
    return og.provider_lookup(load(spark, tables_dir, "providers"), provider_id)


def distinct_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable game ids that drive tick collection."""
    return og.distinct_game_ids(load(spark, tables_dir, "team_games"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day and weekday of each kickoff."""
    return og.calendar_features(load(spark, tables_dir, "team_games"))


def late_tick_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game with ticks: share of ticks after kickoff and how far they move the last price from the close."""
    return cl.late_tick_share(load(spark, tables_dir, "line_ticks"), load(spark, tables_dir, "team_games"))


def audit_team_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team-game rows that contradict themselves or each other, counted by problem.

    All distinct rows are written to ``checked_games``, those with a problem apart from the sound ones.
    """
    checked = audit.with_problems(load(spark, tables_dir, "team_games")).withColumn("sound", F.size("problems") == 0)
    written = write_table(checked, f"{output_dir(spark, out_dir, 'audit')}/checked_games", partition_by=["sound"])
    return audit.problem_counts(written.where("not sound"))


def team_form(spark: SparkSession, tables_dir: str, last: int = 5) -> DataFrame:
    """Each team's form over its last settled games before every kickoff."""
    return _team_form(load(spark, tables_dir, "team_games"), last)


def fair_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game's expected margin from ratings on earlier results, against the bookmaker's line: finds mispriced games."""
    return _fair_spreads(load(spark, tables_dir, "team_games"))
