"""Declared schemas and column groups of the betting tables."""

from __future__ import annotations

from pyspark.sql import types as T

TEAMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("displayName", T.StringType()),
])

PROVIDERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

#: The 30 columns of the team-by-game fact table, in their published order.
TEAM_GAMES = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("game_date", T.TimestampType()),
    T.StructField("final_lineDate", T.TimestampType()),
    T.StructField("api_team_id", T.StringType()),
    T.StructField("is_home", T.IntegerType()),
    T.StructField("is_away", T.IntegerType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("overOdds", T.DoubleType()),
    T.StructField("underOdds", T.DoubleType()),
    T.StructField("totalLine", T.DoubleType()),
    T.StructField("totalResult", T.StringType()),
    T.StructField("moneyLineOdds", T.DoubleType()),
    T.StructField("moneylineWinner", T.BooleanType()),
    T.StructField("spreadOdds", T.DoubleType()),
    T.StructField("spreadWinner", T.BooleanType()),
    T.StructField("api_team_score", T.DoubleType()),
    T.StructField("opponent_score", T.DoubleType()),
    T.StructField("api_team_won", T.BooleanType()),
    T.StructField("home_team_id", T.StringType()),
    T.StructField("home_winner", T.BooleanType()),
    T.StructField("home_score", T.DoubleType()),
    T.StructField("home_curr_rank", T.LongType()),
    T.StructField("home_prev_rank", T.LongType()),
    T.StructField("home_rank_summary", T.StringType()),
    T.StructField("away_team_id", T.StringType()),
    T.StructField("away_winner", T.BooleanType()),
    T.StructField("away_score", T.DoubleType()),
    T.StructField("away_curr_rank", T.LongType()),
    T.StructField("away_prev_rank", T.LongType()),
    T.StructField("away_rank_summary", T.StringType()),
])
TEAM_GAME_COLUMNS = [f.name for f in TEAM_GAMES.fields]
BOOLEAN_RESULT_COLUMNS = ["moneylineWinner", "spreadWinner", "api_team_won", "home_winner", "away_winner"]

LINE_TICKS = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("lineDate", T.TimestampType()),
    T.StructField("awayOdds", T.DoubleType()),
    T.StructField("homeOdds", T.DoubleType()),
    T.StructField("tick_seq", T.LongType()),
])

PICKS = T.StructType([
    T.StructField("pick_id", T.LongType()),
    T.StructField("portfolio", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("placed_at", T.TimestampType()),
    T.StructField("predicted_prob", T.DoubleType()),
])

LANDED_DOCS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("crawl_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

#: Game-level columns kept when perspectives collapse to one row per game.
UNIQUE_GAME_COLUMNS = [
    "game_id", "game_date", "final_lineDate", "home_team_id", "away_team_id", "home_score", "away_score",
    "home_winner", "away_winner", "totalLine", "totalResult", "spread", "spreadWinner",
]

#: The ten columns a bettor on one team needs.
PERSPECTIVE_COLUMNS = [
    "game_id", "api_team_id", "is_home", "is_away", "api_team_score", "opponent_score", "api_team_won",
    "spread", "moneyLineOdds", "spreadOdds",
]

TEAM_NAME_COLUMNS = ["team_abbr", "team_name", "home_team_name", "home_team_abbr", "away_team_name", "away_team_abbr"]

MOVEMENT_COLUMNS = [
    "start_home_odds", "end_home_odds", "start_away_odds", "end_away_odds", "home_odds_change", "away_odds_change",
    "home_odds_pct_change", "away_odds_pct_change", "home_odds_std", "away_odds_std", "home_direction_changes",
    "away_direction_changes", "movement_count",
]

LABEL_COLUMNS = [
    "home_team_won", "away_team_won", "over_hit", "under_hit", "home_covered_spread", "away_covered_spread",
    "this_team_covered",
]

#: Model inputs: nine market columns, the thirteen movement features and four calendar parts.
MARKET_FEATURES = ["spread", "overOdds", "underOdds", "totalLine", "moneyLineOdds", "spreadOdds", "is_home", "is_away",
                   "api_team_id_num"]
CALENDAR_FEATURES = ["game_year", "game_month", "game_day", "game_dayofweek"]
MODEL_FEATURES = MARKET_FEATURES + MOVEMENT_COLUMNS + CALENDAR_FEATURES
