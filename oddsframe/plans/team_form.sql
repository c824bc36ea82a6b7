-- Results of each team's last five settled games before every kickoff.
WITH d AS (
    SELECT DISTINCT * FROM team_games
), rows AS (
    SELECT * FROM d WHERE (game_id, api_team_id) IN (SELECT (game_id, api_team_id) FROM d GROUP BY game_id, api_team_id HAVING count(*) = 1)
        AND (is_home = 1 OR is_away = 1) AND game_date IS NOT NULL
), prior AS (
    SELECT r.game_id, r.api_team_id, p.game_date, p.api_team_won, p.api_team_score - p.opponent_score AS margin, p.spreadWinner,
           row_number() OVER (PARTITION BY r.game_id, r.api_team_id ORDER BY p.game_date DESC, p.game_id DESC) AS rn
    FROM rows r JOIN rows p ON p.api_team_id = r.api_team_id AND p.game_date < r.game_date AND p.api_team_won IS NOT NULL
), form AS (
    SELECT game_id, api_team_id, count(*) AS n, avg(CAST(api_team_won AS INT)) AS win_rate, avg(margin) AS avg_margin,
           avg(CAST(spreadWinner AS INT)) AS cover_rate, max(game_date) AS latest
    FROM prior WHERE rn <= 5 GROUP BY game_id, api_team_id
)
SELECT r.game_id, r.api_team_id, r.game_date, CAST(coalesce(f.n, 0) AS INT) AS prior_games, f.win_rate, f.avg_margin, f.cover_rate,
       (epoch_us(r.game_date) - epoch_us(f.latest)) / 86400000000.0 AS days_rest
FROM rows r LEFT JOIN form f ON f.game_id = r.game_id AND f.api_team_id = r.api_team_id
