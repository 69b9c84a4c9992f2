-- uses: team_matches, silver_innings, silver_deliveries
WITH undecided AS (
    SELECT team, count(*) FILTER (winner IN ('No Result', '')) AS no_results
    FROM team_matches GROUP BY team
), conceded AS (
    SELECT side.team, avg(total_runs) AS runs
    FROM team_matches AS side JOIN silver_innings AS other USING (match_id)
    WHERE innings_number IN (1, 2) AND other.team <> side.team GROUP BY side.team
), phases AS (
    SELECT team, avg(powerplay) AS powerplay, avg(death) AS death
    FROM (SELECT team, sum(runs_total) FILTER (over_number < 6) AS powerplay,
                 sum(runs_total) FILTER (over_number >= 16) AS death
          FROM team_matches JOIN silver_deliveries USING (match_id)
          WHERE innings_number IN (1, 2) AND batting_team = team
          GROUP BY team, match_id, innings_number)
    GROUP BY team
)
SELECT team AS team_name, no_results, coalesce(runs, 0) AS avg_score_bowling,
       coalesce(powerplay, 0) AS powerplay_avg_score, coalesce(death, 0) AS death_overs_avg_score
FROM undecided LEFT JOIN conceded USING (team) LEFT JOIN phases USING (team)
