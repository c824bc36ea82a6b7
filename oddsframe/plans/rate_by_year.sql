-- Spread-cover rate per calendar year (UTC) of kickoff.
SELECT CAST(year(game_date AT TIME ZONE 'UTC') AS INT) AS year, avg(CAST(spreadWinner IS TRUE AS INT)) AS rate,
       CAST(count(*) AS BIGINT) AS n
FROM team_games WHERE game_date IS NOT NULL GROUP BY 1
