-- Feature rows with at most 7 of the 26 model features missing.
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
), movement AS (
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
), labelled AS (
    SELECT g.*,
       CAST((g.is_home = 1 AND g.home_winner IS TRUE) OR (g.is_home IS DISTINCT FROM 1 AND g.away_winner IS FALSE) AS INT) AS home_team_won,
       CAST((g.is_away = 1 AND g.away_winner IS TRUE) OR (g.is_away IS DISTINCT FROM 1 AND g.home_winner IS FALSE) AS INT) AS away_team_won,
       CAST(coalesce(g.totalResult = 'O', false) AS INT) AS over_hit,
       CAST(coalesce(g.totalResult = 'U', false) AS INT) AS under_hit,
       CAST((g.is_home = 1 AND g.spreadWinner IS TRUE) OR (g.is_home IS DISTINCT FROM 1 AND g.spreadWinner IS FALSE) AS INT) AS home_covered_spread,
       CAST((g.is_away = 1 AND g.spreadWinner IS TRUE) OR (g.is_away IS DISTINCT FROM 1 AND g.spreadWinner IS FALSE) AS INT) AS away_covered_spread,
       CAST(g.spreadWinner IS TRUE AS INT) AS this_team_covered
    FROM team_games g
), features AS (
    SELECT l.game_id, l.game_date, l.final_lineDate, l.api_team_id, l.is_home, l.is_away, l.spread, l.overOdds,
           l.underOdds, l.totalLine, l.totalResult, l.moneyLineOdds, CAST(l.moneylineWinner AS INT) AS moneylineWinner,
           l.spreadOdds, CAST(l.spreadWinner AS INT) AS spreadWinner, l.api_team_score, l.opponent_score,
           CAST(l.api_team_won AS INT) AS api_team_won, l.home_team_id, CAST(l.home_winner AS INT) AS home_winner,
           l.home_score, l.home_curr_rank, l.home_prev_rank, l.home_rank_summary, l.away_team_id,
           CAST(l.away_winner AS INT) AS away_winner, l.away_score, l.away_curr_rank, l.away_prev_rank,
           l.away_rank_summary,
           o.abbreviation AS team_abbr, o.displayName AS team_name, h.displayName AS home_team_name,
           h.abbreviation AS home_team_abbr, a.displayName AS away_team_name, a.abbreviation AS away_team_abbr,
           m.start_home_odds, m.end_home_odds, m.start_away_odds, m.end_away_odds, m.home_odds_change,
           m.away_odds_change, m.home_odds_pct_change, m.away_odds_pct_change, m.home_odds_std, m.away_odds_std,
           m.home_direction_changes, m.away_direction_changes, m.movement_count,
           l.home_team_won, l.away_team_won, l.over_hit, l.under_hit, l.home_covered_spread, l.away_covered_spread,
           l.this_team_covered
    FROM labelled l
    LEFT JOIN teams o ON l.api_team_id = o.id
    LEFT JOIN teams h ON l.home_team_id = h.id
    LEFT JOIN teams a ON l.away_team_id = a.id
    LEFT JOIN movement m ON l.game_id = m.game_id
)
, model_rows AS (
    SELECT *, TRY_CAST(api_team_id AS DOUBLE) AS api_team_id_num,
           year(game_date AT TIME ZONE 'UTC') AS game_year, month(game_date AT TIME ZONE 'UTC') AS game_month,
           day(game_date AT TIME ZONE 'UTC') AS game_day, isodow(game_date AT TIME ZONE 'UTC') - 1 AS game_dayofweek
    FROM features
), kept AS (
    SELECT *, (CAST(spread IS NULL AS INT) + CAST(overOdds IS NULL AS INT) + CAST(underOdds IS NULL AS INT) + CAST(totalLine IS NULL AS INT) + CAST(moneyLineOdds IS NULL AS INT) + CAST(spreadOdds IS NULL AS INT) + CAST(is_home IS NULL AS INT) + CAST(is_away IS NULL AS INT) + CAST(api_team_id_num IS NULL AS INT) + CAST(start_home_odds IS NULL AS INT) + CAST(end_home_odds IS NULL AS INT) + CAST(start_away_odds IS NULL AS INT) + CAST(end_away_odds IS NULL AS INT) + CAST(home_odds_change IS NULL AS INT) + CAST(away_odds_change IS NULL AS INT) + CAST(home_odds_pct_change IS NULL AS INT) + CAST(away_odds_pct_change IS NULL AS INT) + CAST(home_odds_std IS NULL AS INT) + CAST(away_odds_std IS NULL AS INT) + CAST(home_direction_changes IS NULL AS INT) + CAST(away_direction_changes IS NULL AS INT) + CAST(movement_count IS NULL AS INT) + CAST(game_year IS NULL AS INT) + CAST(game_month IS NULL AS INT) + CAST(game_day IS NULL AS INT) + CAST(game_dayofweek IS NULL AS INT)) AS n_missing
    FROM model_rows
)
SELECT game_id, api_team_id, game_date, CAST(n_missing AS INT) AS n_missing FROM kept WHERE n_missing <= 7
