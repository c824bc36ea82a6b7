-- Quarter-Kelly bets with |profit| above two sample deviations of the portfolio's profit.
WITH RECURSIVE picks_d AS (
    SELECT DISTINCT * FROM picks
), tg_d AS (
    SELECT DISTINCT * FROM team_games
), tg_u AS (
    SELECT game_id, api_team_id, any_value(game_date) AS game_date, any_value(moneyLineOdds) AS ml,
           any_value(api_team_won) AS won
    FROM tg_d GROUP BY game_id, api_team_id HAVING count(*) = 1
), bets AS (
    SELECT p.portfolio, p.pick_id, u.game_date, p.predicted_prob AS p, CAST(u.won AS INT) AS y, u.ml,
           CASE WHEN u.ml > 0 THEN u.ml / 100.0 ELSE 100.0 / abs(u.ml) END AS b
    FROM picks_d p JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
    WHERE u.ml IS NOT NULL AND u.ml <> 0 AND u.won IS NOT NULL AND p.predicted_prob >= 0.5
), plans AS (
    SELECT * FROM (VALUES ('kelly_0.25', 'kelly', 0.25::DOUBLE)) t(plan, kind, param)
), seq AS (
    SELECT b.*, pl.plan, pl.kind, pl.param,
           row_number() OVER (PARTITION BY b.portfolio, pl.plan ORDER BY b.game_date ASC NULLS LAST, b.pick_id) AS n
    FROM bets b, plans pl
), ledger AS (
    SELECT portfolio, plan, n, y, 1000.0::DOUBLE AS before,
           CASE WHEN kind = 'kelly' THEN round_even(least(1000.0 * greatest(0.0, ((b * p - (1.0 - p)) / b) * param), 1000.0), 0)
                ELSE least(param, 1000.0) END AS stake, b
    FROM seq WHERE n = 1
    UNION ALL
    SELECT s.portfolio, s.plan, s.n, s.y, l.after AS before,
           CASE WHEN s.kind = 'kelly' THEN round_even(least(l.after * greatest(0.0, ((s.b * s.p - (1.0 - s.p)) / s.b) * s.param), l.after), 0)
                ELSE least(s.param, l.after) END AS stake, s.b
    FROM (SELECT portfolio, plan, n, before + CASE WHEN y = 1 THEN stake * b ELSE -stake END AS after FROM ledger) l
    JOIN seq s ON s.portfolio = l.portfolio AND s.plan = l.plan AND s.n = l.n + 1
    WHERE l.after > 0
), rows AS (
    SELECT l.portfolio, l.plan, s.pick_id, CAST(l.n AS BIGINT) AS bet_number, l.before AS bankroll_before,
           l.stake AS bet_size, s.ml AS moneyline_odds, s.p AS predicted_prob, s.ml < 0 AS is_favorite,
           CASE WHEN l.y = 1 THEN 'win' ELSE 'loss' END AS outcome,
           CASE WHEN l.y = 1 THEN l.stake * l.b ELSE 0.0 - l.stake END AS profit,
           l.before + CASE WHEN l.y = 1 THEN l.stake * l.b ELSE 0.0 - l.stake END AS bankroll_after
    FROM ledger l JOIN seq s ON s.portfolio = l.portfolio AND s.plan = l.plan AND s.n = l.n
)
, sd AS (SELECT portfolio, stddev_samp(profit) AS s FROM rows GROUP BY portfolio)
SELECT r.portfolio, r.bet_number, r.pick_id, r.profit, 2 * sd.s AS threshold_abs
FROM rows r JOIN sd ON r.portfolio = sd.portfolio WHERE abs(r.profit) > 2 * sd.s
