-- Per game with ticks: share of ticks after kickoff and the drift they add to the last home and away prices.
WITH kick AS (
    SELECT game_id, game_date AS kickoff
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id
                                     ORDER BY CASE WHEN is_home = 1 THEN 0 ELSE 1 END,
                                              CASE WHEN is_home = 1 THEN '' ELSE api_team_id END,
                                              game_id NULLS FIRST, game_date NULLS FIRST, final_lineDate NULLS FIRST,
                                              api_team_id NULLS FIRST, is_home NULLS FIRST, is_away NULLS FIRST,
                                              spread NULLS FIRST, overOdds NULLS FIRST, underOdds NULLS FIRST,
                                              totalLine NULLS FIRST, totalResult NULLS FIRST, moneyLineOdds NULLS FIRST,
                                              moneylineWinner NULLS FIRST, spreadOdds NULLS FIRST,
                                              spreadWinner NULLS FIRST, api_team_score NULLS FIRST,
                                              opponent_score NULLS FIRST, api_team_won NULLS FIRST,
                                              home_team_id NULLS FIRST, home_winner NULLS FIRST, home_score NULLS FIRST,
                                              home_curr_rank NULLS FIRST, home_prev_rank NULLS FIRST,
                                              home_rank_summary NULLS FIRST, away_team_id NULLS FIRST,
                                              away_winner NULLS FIRST, away_score NULLS FIRST,
                                              away_curr_rank NULLS FIRST, away_prev_rank NULLS FIRST,
                                              away_rank_summary NULLS FIRST) AS rn
        FROM team_games
        WHERE game_id IS NOT NULL
    ) WHERE rn = 1
), t AS (
    SELECT l.game_id, l.lineDate, l.tick_seq, l.homeOdds, l.awayOdds, k.kickoff,
           coalesce(l.lineDate > k.kickoff, false) AS late,
           k.kickoff IS NOT NULL AND NOT coalesce(l.lineDate > k.kickoff, false) AS before_kickoff
    FROM line_ticks l LEFT JOIN kick k ON l.game_id = k.game_id
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY game_id ORDER BY lineDate DESC NULLS LAST, tick_seq DESC) AS rn_last,
           row_number() OVER (PARTITION BY game_id, before_kickoff
                              ORDER BY lineDate DESC NULLS LAST, tick_seq DESC) AS rn_side
    FROM t
), per_game AS (
    SELECT game_id, any_value(kickoff) AS kickoff, CAST(count(*) AS BIGINT) AS n_ticks,
           CASE WHEN any_value(kickoff) IS NULL THEN NULL ELSE CAST(count_if(late) AS BIGINT) END AS late_ticks,
           max(CASE WHEN before_kickoff AND rn_side = 1 THEN homeOdds END) AS closing_home_odds,
           max(CASE WHEN rn_last = 1 THEN homeOdds END) AS last_home_odds,
           max(CASE WHEN before_kickoff AND rn_side = 1 THEN awayOdds END) AS closing_away_odds,
           max(CASE WHEN rn_last = 1 THEN awayOdds END) AS last_away_odds
    FROM ranked
    GROUP BY game_id
)
SELECT game_id, kickoff, n_ticks, late_ticks, late_ticks / n_ticks AS late_share,
       closing_home_odds, last_home_odds, last_home_odds - closing_home_odds AS home_late_drift,
       closing_away_odds, last_away_odds, last_away_odds - closing_away_odds AS away_late_drift
FROM per_game
