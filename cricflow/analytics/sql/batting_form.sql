-- uses: silver_deliveries, silver_matches
WITH scores AS (
    SELECT batter, sum(runs_batter)::BIGINT AS score,
           greatest(0, 6 - row_number() OVER (
               PARTITION BY batter ORDER BY match_date DESC NULLS LAST, match_id DESC)) AS weight
    FROM silver_deliveries JOIN silver_matches USING (match_id)
    WHERE batter IS NOT NULL GROUP BY batter, match_id, match_date
)
SELECT batter AS player_name, avg(score) AS mean_score, stddev_samp(score) AS score_std,
       1 / (1 + coalesce(score_std, 0)) AS consistency_score,
       sum(weight * score) / sum(weight) AS form_index
FROM scores GROUP BY batter
