-- Per pick: quoted and closing moneyline of the backed side, their implied probabilities and the edge.
WITH picks_d AS (
    SELECT DISTINCT * FROM picks
), tg_d AS (
    SELECT DISTINCT * FROM team_games
), tg_u AS (
    SELECT game_id, api_team_id, any_value(moneyLineOdds) AS ml
    FROM tg_d GROUP BY game_id, api_team_id HAVING count(*) = 1
), kick AS (
    SELECT game_id, game_date AS kickoff, home_team_id, away_team_id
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
), closing AS (
    SELECT game_id, homeOdds AS closing_home_odds, awayOdds AS closing_away_odds
    FROM (
        SELECT l.*, row_number() OVER (PARTITION BY l.game_id ORDER BY l.lineDate DESC NULLS LAST, l.tick_seq DESC) AS rn
        FROM line_ticks l JOIN kick k ON l.game_id = k.game_id
        WHERE k.kickoff IS NOT NULL AND NOT coalesce(l.lineDate > k.kickoff, false)
    ) WHERE rn = 1
), lines AS (
    SELECT g.game_id, k.home_team_id, k.away_team_id, c.closing_home_odds, c.closing_away_odds
    FROM (SELECT DISTINCT game_id FROM line_ticks) g
    LEFT JOIN kick k ON g.game_id = k.game_id
    LEFT JOIN closing c ON g.game_id = c.game_id
), priced AS (
    SELECT p.pick_id, p.portfolio, p.model, p.game_id, p.team_id,
           CASE WHEN p.team_id = l.home_team_id THEN 'home' WHEN p.team_id = l.away_team_id THEN 'away' END AS side,
           u.ml AS quoted_odds,
           CASE WHEN p.team_id = l.home_team_id THEN l.closing_home_odds
                WHEN p.team_id = l.away_team_id THEN l.closing_away_odds END AS closing_odds
    FROM picks_d p
    JOIN tg_u u ON p.game_id = u.game_id AND p.team_id = u.api_team_id
    LEFT JOIN lines l ON p.game_id = l.game_id
), implied AS (
    SELECT *,
           CASE WHEN quoted_odds < 0 THEN abs(quoted_odds) / (abs(quoted_odds) + 100.0)
                WHEN quoted_odds > 0 THEN 100.0 / (quoted_odds + 100.0) END AS quoted_implied,
           CASE WHEN closing_odds < 0 THEN abs(closing_odds) / (abs(closing_odds) + 100.0)
                WHEN closing_odds > 0 THEN 100.0 / (closing_odds + 100.0) END AS closing_implied
    FROM priced
)
SELECT pick_id, portfolio, model, game_id, team_id, side, quoted_odds, closing_odds, quoted_implied, closing_implied,
       closing_implied - quoted_implied AS clv_edge
FROM implied
