-- Every team-game row paired with every tick of its game.
SELECT g.game_id, g.api_team_id, g.is_home, g.moneyLineOdds, t.lineDate, t.tick_seq, t.homeOdds, t.awayOdds
FROM team_games g JOIN line_ticks t ON g.game_id = t.game_id
WHERE g.game_id IS NOT NULL AND length(g.game_id) > 0
