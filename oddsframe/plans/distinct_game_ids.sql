-- Distinct usable game ids.
SELECT DISTINCT game_id FROM team_games WHERE game_id IS NOT NULL AND length(trim(game_id)) > 0
