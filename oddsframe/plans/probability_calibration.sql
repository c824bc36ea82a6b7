-- Predicted, market and observed win rates per model and tenth of probability.
WITH results AS (
    SELECT game_id, api_team_id, any_value(moneyLineOdds) AS ml, any_value(api_team_won) AS won
    FROM (SELECT DISTINCT * FROM team_games) GROUP BY game_id, api_team_id HAVING count(*) = 1
), bets AS (
    SELECT model, predicted_prob AS p, CAST(won AS INT) AS y,
           1 / (1 + CASE WHEN ml > 0 THEN ml / 100 ELSE 100 / abs(ml) END) AS market
    FROM (SELECT DISTINCT * FROM picks) k JOIN results r ON k.game_id = r.game_id AND k.team_id = r.api_team_id
    WHERE ml <> 0 AND won IS NOT NULL AND predicted_prob BETWEEN 0 AND 1
)
SELECT model, CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: p >= x)) AS INT) AS bin,
       count(*) AS n, avg(p) AS mean_prob, avg(market) AS mean_market_prob, avg(y) AS win_rate,
       avg((y - p) * (y - p)) AS brier, avg((y - market) * (y - market)) AS market_brier
FROM bets GROUP BY ALL
