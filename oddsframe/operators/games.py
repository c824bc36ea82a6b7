"""Team-game operators: game rows, perspectives, labels, names and the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.operators.joins import broadcast_if_small
from oddsframe.operators.movement import movement_features


def chosen_rows(team_games: DataFrame) -> DataFrame:
    """One whole row per non-null game_id: the home perspective if present, else the lowest team id.

    Different rows that still tie are decided by their values, column by column, so the choice doesn't depend on row order.
    ``min_by`` over a preference key is a partially aggregated reduction, so a
    game with many repeated rows never gathers in one place.
    """
    row = F.struct(*team_games.columns)
    away_team = F.when(F.col("is_home") == 1, F.lit("")).otherwise(F.col("api_team_id"))
    preference = F.struct(F.when(F.col("is_home") == 1, 0).otherwise(1), away_team, row)
    picked = (team_games.where(F.col("game_id").isNotNull())
              .groupBy("game_id")
              .agg(F.min_by(row, preference).alias("g")))
    return picked.select("g.*")


def unique_games(team_games: DataFrame) -> DataFrame:
    """One row per game with the game-level columns of its chosen row."""
    return chosen_rows(team_games).select(*schemas.UNIQUE_GAME_COLUMNS)


def game_perspectives(team_games: DataFrame) -> DataFrame:
    """The ten-column per-team view, repeats kept."""
    return team_games.select(*schemas.PERSPECTIVE_COLUMNS)


def _true(c: str) -> Column:
    return F.col(c).eqNullSafe(F.lit(True))


def _false(c: str) -> Column:
    return F.col(c).eqNullSafe(F.lit(False))


def outcome_label_columns() -> dict[str, Column]:
    """The seven 0/1 labels from nullable result flags; a null flag is neither true nor false."""
    home = F.col("is_home").eqNullSafe(F.lit(1))
    away = F.col("is_away").eqNullSafe(F.lit(1))
    return {
        "home_team_won": ((home & _true("home_winner")) | (~home & _false("away_winner"))).cast("int"),
        "away_team_won": ((away & _true("away_winner")) | (~away & _false("home_winner"))).cast("int"),
        "over_hit": F.col("totalResult").eqNullSafe(F.lit("O")).cast("int"),
        "under_hit": F.col("totalResult").eqNullSafe(F.lit("U")).cast("int"),
        "home_covered_spread": ((home & _true("spreadWinner")) | (~home & _false("spreadWinner"))).cast("int"),
        "away_covered_spread": ((away & _true("spreadWinner")) | (~away & _false("spreadWinner"))).cast("int"),
        "this_team_covered": _true("spreadWinner").cast("int"),
    }


def outcome_labels(team_games: DataFrame) -> DataFrame:
    """Per row: keys plus the seven outcome labels."""
    return team_games.select("game_id", "api_team_id",
                             *[e.alias(n) for n, e in outcome_label_columns().items()])


def bools_to_int(df: DataFrame, columns=None) -> DataFrame:
    """Cast boolean columns to 0/1 integers, keeping nulls."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "boolean"]
    return df.withColumns({c: F.col(c).cast("int") for c in cols if c in df.columns})


def attach_team_names(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Join the team dimension in three roles (own, home, away).

    The team dimension is a short list (one row per franchise), so it is
    broadcast once its row count is confirmed small; ids are unique there, so
    no row multiplies.
    """
    dim = broadcast_if_small(teams.select("id", "abbreviation", "displayName"))
    own = dim.select(F.col("id").alias("_own_id"), F.col("abbreviation").alias("team_abbr"),
                     F.col("displayName").alias("team_name"))
    home = dim.select(F.col("id").alias("_home_id"), F.col("displayName").alias("home_team_name"),
                      F.col("abbreviation").alias("home_team_abbr"))
    away = dim.select(F.col("id").alias("_away_id"), F.col("displayName").alias("away_team_name"),
                      F.col("abbreviation").alias("away_team_abbr"))
    out = (team_games
           .join(own, F.col("api_team_id") == F.col("_own_id"), "left")
           .join(home, F.col("home_team_id") == F.col("_home_id"), "left")
           .join(away, F.col("away_team_id") == F.col("_away_id"), "left"))
    return out.drop("_own_id", "_home_id", "_away_id")


def team_names(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Keys plus the six name columns."""
    return attach_team_names(team_games, teams).select(
        "game_id", "api_team_id", "home_team_id", "away_team_id", *schemas.TEAM_NAME_COLUMNS)


def feature_table(team_games: DataFrame, ticks: DataFrame, teams: DataFrame, movement: DataFrame | None = None) -> DataFrame:
    """The 56-column modelling table; every team-game row is kept."""
    mv = movement if movement is not None else movement_features(ticks)
    labelled = team_games.select(*schemas.TEAM_GAME_COLUMNS,
                                 *[e.alias(n) for n, e in outcome_label_columns().items()])
    named = attach_team_names(labelled, teams)
    joined = named.join(mv, on="game_id", how="left")
    joined = bools_to_int(joined, schemas.BOOLEAN_RESULT_COLUMNS)
    return joined.select(*schemas.TEAM_GAME_COLUMNS, *schemas.TEAM_NAME_COLUMNS, *schemas.MOVEMENT_COLUMNS,
                         *schemas.LABEL_COLUMNS)


def games_with_ticks(team_games: DataFrame, ticks: DataFrame) -> DataFrame:
    """Every team row paired with every tick of its game (non-null, non-empty ids).

    The team rows (about two per game) are broadcast when their count is confirmed
    small, so the ticks are never shuffled; otherwise both sides are shuffled on
    the game id and adaptive execution splits a heavily traded game's partition.
    """
    usable = (F.col("game_id").isNotNull()) & (F.length(F.col("game_id")) > 0)
    left = broadcast_if_small(team_games.where(usable).select("game_id", "api_team_id", "is_home", "moneyLineOdds"))
    right = ticks.where(usable).select("game_id", "lineDate", "tick_seq", "homeOdds", "awayOdds")
    return left.join(right, on="game_id", how="inner").select(
        "game_id", "api_team_id", "is_home", "moneyLineOdds", "lineDate", "tick_seq", "homeOdds", "awayOdds")


def distinct_game_ids(team_games: DataFrame) -> DataFrame:
    """Distinct stored game ids that are not null and not blank."""
    return (team_games.where(F.col("game_id").rlike(r"\S")).select("game_id").distinct())


def collection_summary(teams: DataFrame, team_games: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row of table sizes, distinct games and teams, and rows per listed team.

    The three tables are tagged, unioned and counted per id, so that only one row for each id remains to be told apart.
    """
    none = F.lit(None).cast("string")
    tagged = (teams.select(F.lit(0).alias("_src"), none.alias("_game"), none.alias("_team"))
              .unionByName(team_games.select(F.lit(1).alias("_src"), F.col("game_id").alias("_game"), F.col("api_team_id").alias("_team")))
              .unionByName(ticks.select(F.lit(2).alias("_src"), F.col("game_id").alias("_game"), none.alias("_team"))))
    counts = tagged.groupBy("_src", "_game", "_team").agg(F.count(F.lit(1)).alias("_n"))
    src = F.col("_src")
    agg = counts.agg(
        *[F.coalesce(F.sum(F.when(src == i, F.col("_n"))), F.lit(0)).alias(name)
          for i, name in enumerate(("teams_rows", "team_game_rows", "tick_rows"))],
        F.count_distinct(F.when(src == 1, F.col("_game"))).alias("unique_games"),
        F.count_distinct(F.when(src == 1, F.col("_team"))).alias("teams_seen"),
        F.count_if((src == 2) & F.col("_game").isNotNull()).alias("tick_games"))
    return agg.select(
        F.col("teams_rows").cast("long"), F.col("team_game_rows").cast("long"), F.col("tick_rows").cast("long"),
        F.col("unique_games").cast("long"), F.col("teams_seen").cast("long"), F.col("tick_games").cast("long"),
        F.try_divide(F.col("team_game_rows").cast("double"),
                     F.when(F.col("teams_rows") > 0, F.col("teams_rows").cast("double"))).alias("rows_per_team"))


def provider_lookup(providers: DataFrame, provider_id: str = "1002") -> DataFrame:
    """Name of the provider with this id (first name in sort order, nulls last), else 'Unknown'."""
    match = providers.where(F.col("id") == F.lit(provider_id))
    best = match.agg(F.min_by(F.col("name"), F.struct(F.col("name").isNull(), F.col("name"))).alias("name"))
    return best.select(F.lit(provider_id).alias("provider_id"), F.coalesce(F.col("name"), F.lit("Unknown")).alias("name"))


def calendar_features(team_games: DataFrame) -> DataFrame:
    """Year, month, day and weekday (Monday = 0) of each kickoff."""
    from oddsframe.functions.timefmt import calendar_parts
    return team_games.select("game_id", "api_team_id",
                             *[e.alias(n) for n, e in calendar_parts("game_date").items()])
