-- uses: silver_innings
SELECT innings_number, 10 * floor(total_runs / 10)::BIGINT AS bucket_start,
       count(*) AS innings_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY innings_number) AS share_pct
FROM silver_innings WHERE innings_number IN (1, 2) GROUP BY innings_number, bucket_start
