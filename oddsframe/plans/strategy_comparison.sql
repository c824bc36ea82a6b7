-- Three betting strategies per model: favoured teams, very likely winners, and against the market's move.
WITH picks_d AS (
    SELECT DISTINCT * FROM picks
), tg_d AS (
    SELECT DISTINCT * FROM team_games
), tg_u AS (
    SELECT game_id, api_team_id, any_value(game_date) AS game_date, any_value(moneyLineOdds) AS ml,
           any_value(api_team_won) AS won
    FROM tg_d GROUP BY game_id, api_team_id HAVING count(*) = 1
), strategy AS (
    SELECT p.pick_id, p.portfolio, p.model, p.game_id, p.team_id, p.placed_at, u.game_date, p.predicted_prob,
           u.ml AS moneyline_odds, CAST(u.won AS INT) AS actual_outcome,
           CASE WHEN u.ml > 0 THEN u.ml / 100.0 WHEN u.ml < 0 THEN 100.0 / abs(u.ml) END AS payout_mult
    FROM picks_d p JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
), ordered AS (
    SELECT game_id, homeOdds, awayOdds,
           row_number() OVER (PARTITION BY game_id ORDER BY lineDate ASC NULLS FIRST, tick_seq) AS rn,
           count(*) OVER (PARTITION BY game_id) AS n
    FROM line_ticks
), ends AS (
    SELECT s.game_id, s.homeOdds AS sh, s.awayOdds AS sa, e.homeOdds AS eh, e.awayOdds AS ea
    FROM ordered s JOIN ordered e ON s.game_id = e.game_id AND s.rn = 1 AND e.rn = e.n AND e.n >= 2
), prices AS (
    SELECT t.game_id, t.api_team_id AS team_id,
           CASE WHEN t.is_home = 1 THEN e.sh WHEN t.is_away = 1 THEN e.sa END AS s,
           CASE WHEN t.is_home = 1 THEN e.eh WHEN t.is_away = 1 THEN e.ea END AS e
    FROM (SELECT DISTINCT game_id, api_team_id, is_home, is_away FROM team_games) t JOIN ends e ON t.game_id = e.game_id
), moved AS (
    SELECT DISTINCT game_id, team_id FROM prices
    WHERE CASE WHEN e > 0 THEN 100 / (e + 100) WHEN e < 0 THEN -e / (100 - e) END
        < CASE WHEN s > 0 THEN 100 / (s + 100) WHEN s < 0 THEN -s / (100 - s) END
), settled AS (
    SELECT * FROM strategy WHERE payout_mult IS NOT NULL AND actual_outcome IS NOT NULL
), bets AS (
    SELECT 'standard' AS strategy, * FROM settled WHERE predicted_prob >= 0.5
    UNION ALL
    SELECT 'high_confidence', * FROM settled WHERE predicted_prob >= 0.75
    UNION ALL
    SELECT 'contrarian', s.* FROM settled s SEMI JOIN moved USING (game_id, team_id)
), profits AS (
    SELECT model, strategy, actual_outcome, CASE WHEN actual_outcome = 1 THEN payout_mult ELSE -1.0 END AS profit FROM bets
)
SELECT model, strategy, count(*) AS bets, 100.0 * avg(actual_outcome) AS win_rate_pct, sum(profit) AS profit_units,
       100.0 * sum(profit) / count(*) AS roi_pct
FROM profits GROUP BY model, strategy
