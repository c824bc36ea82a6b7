-- Calendar parts of each kickoff in UTC, Monday = 0.
SELECT game_id, api_team_id,
       CAST(year(game_date AT TIME ZONE 'UTC') AS INT) AS game_year,
       CAST(month(game_date AT TIME ZONE 'UTC') AS INT) AS game_month,
       CAST(day(game_date AT TIME ZONE 'UTC') AS INT) AS game_day,
       CAST(isodow(game_date AT TIME ZONE 'UTC') - 1 AS INT) AS game_dayofweek
FROM team_games
