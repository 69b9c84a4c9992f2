-- uses: silver_matches, silver_deliveries, dim_players, dim_teams
SELECT 'match' AS rule, match_id::VARCHAR AS missing_value, count(*) AS occurrences
FROM deliveries ANTI JOIN matches USING (match_id)
WHERE match_id IS NOT NULL GROUP BY match_id
UNION ALL
SELECT 'player', player_name, count(*)
FROM (SELECT unnest([non_striker, wicket_player_out]) AS player_name FROM silver_deliveries)
ANTI JOIN dim_players USING (player_name)
WHERE player_name IS NOT NULL GROUP BY player_name
UNION ALL
SELECT 'team', winner, count(*)
FROM silver_matches ANTI JOIN dim_teams ON winner = team_name
WHERE winner NOT IN ('No Result', '') GROUP BY winner
