-- uses: silver_deliveries
WITH kept AS (
    SELECT *, (extras_wides <= 0 AND extras_noballs <= 0)::INT AS legal FROM silver_deliveries
    WHERE innings_number IS NOT NULL AND over_number IS NOT NULL AND ball_in_over IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY match_id, innings_number, over_number, ball_in_over)
)
SELECT match_id, innings_number, over_number, ball_in_over, row_id,
       (sum(runs_total) OVER so_far)::BIGINT AS cumulative_score,
       (sum(is_wicket) OVER so_far)::BIGINT AS cumulative_wickets,
       coalesce(6 * sum(runs_total) OVER so_far / nullif(sum(legal) OVER so_far, 0), 0)
           AS current_run_rate
FROM kept
WINDOW so_far AS (PARTITION BY match_id, innings_number ORDER BY over_number, ball_in_over)
