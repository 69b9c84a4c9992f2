-- uses: silver_matches, silver_deliveries, agg_player_batting, agg_team_performance
SELECT 'matches' AS table_name, count(*) AS row_count FROM silver_matches
UNION ALL SELECT 'balls', count(*) FROM silver_deliveries
UNION ALL SELECT 'batters', count(*) FROM agg_player_batting
UNION ALL SELECT 'teams', count(*) FROM agg_team_performance
