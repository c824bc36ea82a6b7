-- One row per game: the home perspective if any, else the lowest team id; ties by all columns in order.
SELECT game_id, game_date, final_lineDate, home_team_id, away_team_id, home_score, away_score, home_winner,
       away_winner, totalLine, totalResult, spread, spreadWinner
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
