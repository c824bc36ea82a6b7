-- Bets and money open at one time in each standard ledger, and the least free money.
-- The ledgers are replayed bet by bet; then every change of the open stakes is put in order of time.
WITH RECURSIVE picks_d AS (
    SELECT DISTINCT * FROM picks
), tg_d AS (
    SELECT DISTINCT * FROM team_games
), tg_u AS (
    SELECT game_id, api_team_id, any_value(game_date) AS game_date, any_value(moneyLineOdds) AS ml,
           any_value(api_team_won) AS won
    FROM tg_d GROUP BY game_id, api_team_id HAVING count(*) = 1
), bets AS (
    SELECT p.portfolio, p.pick_id, p.placed_at, u.game_date, p.predicted_prob AS p, CAST(u.won AS INT) AS y,
           CASE WHEN u.ml > 0 THEN u.ml / 100.0 ELSE 100.0 / abs(u.ml) END AS b
    FROM picks_d p JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
    WHERE u.ml IS NOT NULL AND u.ml <> 0 AND u.won IS NOT NULL AND p.predicted_prob >= 0.5
), plans AS (
    SELECT * FROM (VALUES ('kelly_0.25', 'kelly', 0.25::DOUBLE), ('flat_10', 'flat', 10.0::DOUBLE), ('flat_50', 'flat', 50.0::DOUBLE)) t(plan, kind, param)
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
), timed AS (
    SELECT l.portfolio, l.plan, l.stake, CASE WHEN l.y = 1 THEN l.stake * l.b ELSE -l.stake END AS profit, s.game_date, s.placed_at,
           coalesce(s.placed_at < s.game_date, false) AS opens
    FROM ledger l JOIN seq s ON s.portfolio = l.portfolio AND s.plan = l.plan AND s.n = l.n
), changes AS (
    SELECT portfolio, plan, placed_at AS moment, CAST(stake > 0 AS INT) AS bets, stake, 0::DOUBLE AS profit FROM timed WHERE opens
    UNION ALL
    SELECT portfolio, plan, game_date, CASE WHEN opens AND stake > 0 THEN -1 ELSE 0 END, CASE WHEN opens THEN -stake ELSE 0 END, profit
    FROM timed WHERE game_date IS NOT NULL
), states AS (
    SELECT portfolio, plan, moment, sum(sum(bets)) OVER w AS open_bets, sum(sum(stake)) OVER w AS open_stake, sum(sum(profit)) OVER w AS settled
    FROM changes GROUP BY portfolio, plan, moment WINDOW w AS (PARTITION BY portfolio, plan ORDER BY moment)
), peaks AS (
    SELECT portfolio, plan, max(open_bets) AS peak_bets, max(open_stake) AS peak_stake, min(1000 + settled - open_stake) AS free
    FROM states GROUP BY portfolio, plan
), first_peak AS (
    SELECT s.portfolio, s.plan, min(s.moment) AS peak_at FROM states s JOIN peaks p ON s.portfolio = p.portfolio AND s.plan = p.plan
    WHERE p.peak_stake > 0.000001 AND s.open_stake > p.peak_stake - 0.000001 GROUP BY s.portfolio, s.plan
), counted AS (
    SELECT portfolio, plan, count(*) AS bets FROM ledger GROUP BY portfolio, plan
)
SELECT c.portfolio, c.plan, CAST(c.bets AS BIGINT) AS bets, CAST(coalesce(p.peak_bets, 0) AS BIGINT) AS peak_bets,
       CASE WHEN p.peak_stake > 0.000001 THEN p.peak_stake ELSE 0 END AS peak_stake, f.peak_at, least(1000, coalesce(p.free, 1000)) AS lowest_free
FROM counted c LEFT JOIN peaks p ON p.portfolio = c.portfolio AND p.plan = c.plan
LEFT JOIN first_peak f ON f.portfolio = c.portfolio AND f.plan = c.plan
