-- Own, home and away team names and abbreviations per team-game row.
SELECT g.game_id, g.api_team_id, g.home_team_id, g.away_team_id,
       o.abbreviation AS team_abbr, o.displayName AS team_name,
       h.displayName AS home_team_name, h.abbreviation AS home_team_abbr,
       a.displayName AS away_team_name, a.abbreviation AS away_team_abbr
FROM team_games g
LEFT JOIN teams o ON g.api_team_id = o.id
LEFT JOIN teams h ON g.home_team_id = h.id
LEFT JOIN teams a ON g.away_team_id = a.id
