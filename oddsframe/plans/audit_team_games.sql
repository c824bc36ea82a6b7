-- Contradictions within and between distinct team-game rows, counted per team's game.
WITH d AS (
    SELECT DISTINCT * FROM team_games
), pairs AS (
    SELECT game_id, api_team_id FROM d GROUP BY ALL HAVING count(*) > 1
), games AS (
    SELECT game_id FROM d GROUP BY game_id
    HAVING count(DISTINCT game_date) > 1 OR count(DISTINCT home_team_id) > 1 OR count(DISTINCT away_team_id) > 1
        OR count(DISTINCT home_score) > 1 OR count(DISTINCT away_score) > 1
), found AS (
    SELECT game_id, api_team_id, 'not_in_game' AS problem FROM d WHERE api_team_id NOT IN (home_team_id, away_team_id)
    UNION ALL
    SELECT game_id, api_team_id, 'wrong_side' FROM d
    WHERE (is_home = 1 AND api_team_id <> home_team_id) OR (is_away = 1 AND api_team_id <> away_team_id)
    UNION ALL
    SELECT game_id, api_team_id, 'winner' FROM d WHERE api_team_won <> (api_team_score > opponent_score)
    UNION ALL
    SELECT game_id, api_team_id, 'spread' FROM d WHERE spreadWinner <> (api_team_score + spread > opponent_score)
    UNION ALL
    SELECT game_id, api_team_id, 'total' FROM d
    WHERE upper(totalResult) <> CASE sign(home_score + away_score - totalLine) WHEN 1 THEN 'O' WHEN -1 THEN 'U' WHEN 0 THEN 'P' END
    UNION ALL
    SELECT d.game_id, d.api_team_id, 'repeated_pair' FROM d SEMI JOIN pairs USING (game_id, api_team_id)
    UNION ALL
    SELECT d.game_id, d.api_team_id, 'game_differs' FROM d SEMI JOIN games USING (game_id)
)
SELECT game_id, api_team_id, problem, count(*) AS n_rows FROM found GROUP BY ALL
