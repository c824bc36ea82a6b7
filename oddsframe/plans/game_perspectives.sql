-- Per-team view of every team-game row.
SELECT game_id, api_team_id, is_home, is_away, api_team_score, opponent_score, api_team_won, spread,
       moneyLineOdds, spreadOdds
FROM team_games
