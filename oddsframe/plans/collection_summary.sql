-- One-row summary of a collection.
SELECT CAST((SELECT count(*) FROM teams) AS BIGINT) AS teams_rows,
       CAST((SELECT count(*) FROM team_games) AS BIGINT) AS team_game_rows,
       CAST((SELECT count(*) FROM line_ticks) AS BIGINT) AS tick_rows,
       CAST((SELECT count(DISTINCT game_id) FROM team_games) AS BIGINT) AS unique_games,
       CAST((SELECT count(DISTINCT api_team_id) FROM team_games) AS BIGINT) AS teams_seen,
       CAST((SELECT count(DISTINCT game_id) FROM line_ticks) AS BIGINT) AS tick_games,
       (SELECT count(*) FROM team_games)::DOUBLE / nullif((SELECT count(*) FROM teams), 0) AS rows_per_team
