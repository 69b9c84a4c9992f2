-- uses: silver_deliveries
SELECT batter AS player_name, count(*) AS matches_played, max(score)::BIGINT AS highest_score,
       count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (score >= 100) AS hundreds
FROM (SELECT batter, sum(runs_batter) AS score FROM silver_deliveries GROUP BY batter, match_id)
WHERE batter IS NOT NULL
GROUP BY batter
