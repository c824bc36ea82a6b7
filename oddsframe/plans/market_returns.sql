-- Yearly unit-stake return of backing each side of the moneyline, spread and total markets.
WITH games AS (
    SELECT DISTINCT * FROM team_games WHERE game_date IS NOT NULL
), bets AS (
    SELECT year(game_date) AS year, 'moneyline' AS market, CASE WHEN moneyLineOdds < 0 THEN 'favorite' ELSE 'underdog' END AS side,
           moneyLineOdds AS price, api_team_won AS won, false AS push
    FROM games
    UNION ALL
    SELECT year(game_date), 'spread', CASE WHEN spread < 0 THEN 'favorite' ELSE 'underdog' END, spreadOdds, spreadWinner,
           coalesce(api_team_score + spread = opponent_score, false)
    FROM games WHERE spread <> 0
    UNION ALL
    SELECT year(game_date), 'total', 'over', overOdds, totalResult = 'O', totalResult = 'P'
    FROM games WHERE is_home = 1 AND totalResult IN ('O', 'U', 'P')
    UNION ALL
    SELECT year(game_date), 'total', 'under', underOdds, totalResult = 'U', totalResult = 'P'
    FROM games WHERE is_home = 1 AND totalResult IN ('O', 'U', 'P')
), settled AS (
    SELECT *, CASE WHEN push THEN 0 WHEN NOT won THEN -1 WHEN price > 0 THEN price / 100 ELSE 100 / abs(price) END AS profit
    FROM bets WHERE won IS NOT NULL AND price <> 0
)
SELECT year, market, side, count(*) AS bets, count(*) FILTER (WHERE won AND NOT push) AS wins,
       count(*) FILTER (WHERE push) AS pushes, sum(profit) AS profit_units, 100 * sum(profit) / count(*) AS roi_pct
FROM settled GROUP BY year, market, side
