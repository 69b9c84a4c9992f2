-- uses: silver_deliveries
WITH figures AS (
    SELECT bowler, sum(is_wicket) AS taken, sum(runs_total) AS runs, count(*) AS balls,
           count(*) FILTER (runs_batter IN (4, 6)) AS boundaries
    FROM silver_deliveries WHERE bowler IS NOT NULL GROUP BY bowler, match_id
)
SELECT bowler AS player_name, first(taken || '/' || runs ORDER BY taken DESC, runs) AS best_figures,
       count(*) FILTER (taken >= 4) AS four_wicket_hauls, avg(taken) AS wickets_per_match,
       100 * sum(boundaries) / sum(balls) AS boundary_conceded_pct
FROM figures GROUP BY bowler
