-- Seven null-safe 0/1 outcome labels per team-game row.
SELECT game_id, api_team_id,
       CAST((is_home = 1 AND home_winner IS TRUE) OR (is_home IS DISTINCT FROM 1 AND away_winner IS FALSE) AS INT) AS home_team_won,
       CAST((is_away = 1 AND away_winner IS TRUE) OR (is_away IS DISTINCT FROM 1 AND home_winner IS FALSE) AS INT) AS away_team_won,
       CAST(coalesce(totalResult = 'O', false) AS INT) AS over_hit,
       CAST(coalesce(totalResult = 'U', false) AS INT) AS under_hit,
       CAST((is_home = 1 AND spreadWinner IS TRUE) OR (is_home IS DISTINCT FROM 1 AND spreadWinner IS FALSE) AS INT) AS home_covered_spread,
       CAST((is_away = 1 AND spreadWinner IS TRUE) OR (is_away IS DISTINCT FROM 1 AND spreadWinner IS FALSE) AS INT) AS away_covered_spread,
       CAST(spreadWinner IS TRUE AS INT) AS this_team_covered
FROM team_games
