-- Headline profile of the team-game table.
SELECT CAST(count(*) AS BIGINT) AS n_rows, 30 AS n_columns, min(game_date) AS first_game_date,
       max(game_date) AS last_game_date, CAST(count(DISTINCT game_id) AS BIGINT) AS n_games,
       CAST(count(DISTINCT api_team_id) AS BIGINT) AS n_teams
FROM team_games
