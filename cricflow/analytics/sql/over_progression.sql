-- uses: over_snapshots
SELECT innings_number, over_number, count(*) AS innings_count, avg(current_score) AS mean_score,
       avg(current_wickets) AS mean_wickets, avg(current_run_rate) AS mean_run_rate
FROM over_snapshots GROUP BY ALL
