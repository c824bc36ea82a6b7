-- Spread of each threshold's bets over the ten odds bands.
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
           CASE WHEN u.ml > 0 THEN u.ml / 100.0 WHEN u.ml < 0 THEN 100.0 / abs(u.ml) END AS payout_mult,
           u.ml < 0 AS is_favorite,
           CASE WHEN u.ml > -10000 AND u.ml <= -300 THEN 1 WHEN u.ml > -300 AND u.ml <= -200 THEN 2
                WHEN u.ml > -200 AND u.ml <= -150 THEN 3 WHEN u.ml > -150 AND u.ml <= -110 THEN 4
                WHEN u.ml > -110 AND u.ml <= 0 THEN 5 WHEN u.ml > 0 AND u.ml <= 110 THEN 6
                WHEN u.ml > 110 AND u.ml <= 150 THEN 7 WHEN u.ml > 150 AND u.ml <= 200 THEN 8
                WHEN u.ml > 200 AND u.ml <= 300 THEN 9 WHEN u.ml > 300 AND u.ml <= 10000 THEN 10 END AS odds_band
    FROM picks_d p JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
), bands AS (
    SELECT * FROM (VALUES (1, 'Heavy Fav (-300+)'), (2, 'Strong Fav (-300 to -200)'), (3, 'Moderate Fav (-200 to -150)'),
                          (4, 'Slight Fav (-150 to -110)'), (5, 'Pick''em'), (6, 'Slight Dog (+100 to +110)'),
                          (7, 'Moderate Dog (+110 to +150)'), (8, 'Strong Dog (+150 to +200)'),
                          (9, 'Heavy Dog (+200 to +300)'), (10, 'Extreme Dog (+300+)')) b(odds_band, odds_category)
), th AS (
    SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75]::DOUBLE[]) AS threshold
), bets AS (
    SELECT s.*, th.threshold FROM strategy s JOIN th ON s.predicted_prob >= th.threshold
    WHERE s.payout_mult IS NOT NULL AND s.actual_outcome IS NOT NULL
), model_rows AS (
    SELECT model, count(*) AS n FROM strategy GROUP BY model
), sweep AS (
    SELECT b.model, b.threshold, CAST(count(*) AS BIGINT) AS bets, 100.0 * count(*) / any_value(r.n) AS coverage_pct,
           100.0 * avg(b.actual_outcome) AS win_rate_pct, 100.0 * avg(b.actual_outcome) AS accuracy_pct,
           sum(CASE WHEN b.actual_outcome = 1 THEN b.payout_mult ELSE -1.0 END) AS profit_units,
           100.0 * sum(CASE WHEN b.actual_outcome = 1 THEN b.payout_mult ELSE -1.0 END) / count(*) AS roi_pct,
           avg(b.moneyline_odds) AS avg_odds, quantile_cont(b.moneyline_odds, 0.5) AS median_odds,
           100.0 * count_if(b.moneyline_odds < 0) / count(*) AS favorite_pct,
           100.0 * count_if(b.moneyline_odds > 0) / count(*) AS underdog_pct,
           avg(b.payout_mult) AS mean_payout, CAST(sum(b.actual_outcome) AS BIGINT) AS wins
    FROM bets b JOIN model_rows r ON b.model = r.model
    GROUP BY b.model, b.threshold
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY roi_pct DESC, threshold) AS rk FROM sweep)
    WHERE rk = 1
), best_bets AS (
    SELECT b.* FROM bets b JOIN best t ON b.model = t.model AND b.threshold = t.threshold
)
, cells AS (
    SELECT model, threshold, odds_band, count(*) AS n FROM bets GROUP BY ALL
), tot AS (
    SELECT model, threshold, count(odds_band) AS banded FROM bets GROUP BY ALL
)
SELECT t.model, t.threshold, b.odds_band, b.odds_category, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CASE WHEN t.banded > 0 THEN coalesce(c.n, 0) * 1.0 / t.banded END AS share
FROM tot t CROSS JOIN bands b
LEFT JOIN cells c ON c.model = t.model AND c.threshold = t.threshold AND c.odds_band = b.odds_band
