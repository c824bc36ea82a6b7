-- Thirteen line-movement features per game with at least two ticks.
WITH ordered AS (
    SELECT game_id, homeOdds, awayOdds,
           row_number() OVER (PARTITION BY game_id ORDER BY lineDate ASC NULLS FIRST, tick_seq) AS rn,
           count(*) OVER (PARTITION BY game_id) AS n
    FROM line_ticks
), lagged AS (
    SELECT *,
           lag(homeOdds, 1) OVER w AS h1, lag(homeOdds, 2) OVER w AS h2,
           lag(awayOdds, 1) OVER w AS a1, lag(awayOdds, 2) OVER w AS a2
    FROM ordered
    WINDOW w AS (PARTITION BY game_id ORDER BY rn)
), per_game AS (
    SELECT game_id, max(n) AS n,
           max(CASE WHEN rn = 1 THEN homeOdds END) AS sh, max(CASE WHEN rn = n THEN homeOdds END) AS eh,
           max(CASE WHEN rn = 1 THEN awayOdds END) AS sa, max(CASE WHEN rn = n THEN awayOdds END) AS ea,
           stddev_samp(homeOdds) AS home_odds_std, stddev_samp(awayOdds) AS away_odds_std,
           count(*) FILTER (WHERE rn >= 3 AND (h1 - h2) * (homeOdds - h1) < 0) AS rh,
           count(*) FILTER (WHERE rn >= 3 AND (a1 - a2) * (awayOdds - a1) < 0) AS ra,
           max(CASE WHEN rn = 2 THEN homeOdds - h1 END) AS fh, max(CASE WHEN rn = n THEN homeOdds - h1 END) AS lh,
           max(CASE WHEN rn = 2 THEN awayOdds - a1 END) AS fa, max(CASE WHEN rn = n THEN awayOdds - a1 END) AS la
    FROM lagged
    GROUP BY game_id
    HAVING count(*) >= 2
)
SELECT game_id,
       sh AS start_home_odds, eh AS end_home_odds, sa AS start_away_odds, ea AS end_away_odds,
       eh - sh AS home_odds_change, ea - sa AS away_odds_change,
       CASE WHEN eh - sh IS NULL THEN NULL WHEN sh = 0 THEN 0.0 ELSE (eh - sh) / sh END AS home_odds_pct_change,
       CASE WHEN ea - sa IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (ea - sa) / sa END AS away_odds_pct_change,
       home_odds_std, away_odds_std,
       CAST(rh + CASE WHEN n >= 3 AND fh * lh < 0 THEN 1 ELSE 0 END AS BIGINT) AS home_direction_changes,
       CAST(ra + CASE WHEN n >= 3 AND fa * la < 0 THEN 1 ELSE 0 END AS BIGINT) AS away_direction_changes,
       CAST(n AS BIGINT) AS movement_count
FROM per_game
