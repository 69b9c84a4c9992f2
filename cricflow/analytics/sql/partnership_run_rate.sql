-- uses: silver_deliveries
SELECT least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b,
       count(DISTINCT (match_id, innings_number)) AS innings_count, count(*) AS balls,
       sum(runs_total)::BIGINT AS runs, avg(runs_total) AS runs_per_ball
FROM silver_deliveries WHERE batter <> non_striker GROUP BY ALL
