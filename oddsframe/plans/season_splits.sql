-- Bets, return and error of the lines per season phase and model.
WITH tg_u AS (
    SELECT game_id, api_team_id, any_value(game_date) AS game_date, any_value(moneyLineOdds) AS ml, any_value(api_team_won) AS won,
           any_value(abs(api_team_score + spread - opponent_score)) AS spread_miss, any_value(abs(home_score + away_score - totalLine)) AS total_miss
    FROM (SELECT DISTINCT * FROM team_games) GROUP BY game_id, api_team_id HAVING count(*) = 1
), bets AS (
    SELECT p.pick_id, p.model, u.game_date, u.spread_miss, u.total_miss, CAST(u.won AS INT) AS y,
           CASE WHEN NOT u.won THEN -1.0 WHEN u.ml > 0 THEN u.ml / 100.0 ELSE 100.0 / abs(u.ml) END AS profit
    FROM (SELECT DISTINCT * FROM picks) p JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
    WHERE u.ml IS NOT NULL AND u.ml <> 0 AND u.won IS NOT NULL AND p.predicted_prob >= 0.5
), phased AS (
    SELECT b.*, coalesce(s.phase, 'off-season') AS phase,
           row_number() OVER (PARTITION BY b.pick_id ORDER BY s.starts_at DESC NULLS LAST, s.phase) AS choice
    FROM bets b LEFT JOIN season_phases s ON s.starts_at <= b.game_date AND (s.ends_at IS NULL OR b.game_date < s.ends_at)
)
SELECT phase, model, CAST(count(*) AS BIGINT) AS bets, 100.0 * avg(y) AS win_rate_pct, sum(profit) AS profit_units,
       100.0 * sum(profit) / count(*) AS roi_pct, avg(spread_miss) AS spread_error, avg(total_miss) AS total_error
FROM phased WHERE choice = 1 GROUP BY phase, model
