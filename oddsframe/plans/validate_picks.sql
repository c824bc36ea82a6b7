-- Status of every pick row: the first failing check, else 'ok'.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pick_id) AS copy_no FROM picks
), games AS (
    SELECT game_id, min(game_date) AS kickoff FROM team_games GROUP BY game_id
), pairs AS (
    SELECT DISTINCT game_id, api_team_id FROM team_games
)
SELECT n.pick_id, CAST(n.copy_no AS INT) AS copy_no,
       CASE WHEN n.copy_no > 1 THEN 'duplicate'
            WHEN n.predicted_prob IS NULL OR isnan(n.predicted_prob) OR n.predicted_prob < 0 OR n.predicted_prob > 1 THEN 'no_probability'
            WHEN g.game_id IS NULL THEN 'unknown_game'
            WHEN t.game_id IS NULL THEN 'unknown_team'
            WHEN n.placed_at > g.kickoff THEN 'late'
            ELSE 'ok' END AS status
FROM numbered n
LEFT JOIN games g ON n.game_id = g.game_id
LEFT JOIN pairs t ON n.game_id = t.game_id AND n.team_id = t.api_team_id
