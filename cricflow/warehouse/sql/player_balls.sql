-- uses: silver_deliveries
-- Each cleaned ball once for its batter and once for its bowler.
SELECT batter AS player_name, match_id, over_number, 1 AS faced, runs_batter AS scored,
       (runs_batter IN (4, 6))::INT AS boundaries, 0 AS bowled, 0 AS conceded, 0 AS taken
FROM silver_deliveries WHERE batter IS NOT NULL
UNION ALL
SELECT bowler, match_id, over_number, 0, 0, 0, 1, runs_total, is_wicket
FROM silver_deliveries WHERE bowler IS NOT NULL
