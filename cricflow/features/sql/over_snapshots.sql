-- uses: silver_deliveries
WITH balls AS (
    SELECT * FROM silver_deliveries WHERE innings_number IN (1, 2) AND over_number IS NOT NULL
), whole AS (
    SELECT match_id, innings_number, first(batting_team ORDER BY row_id) AS batting_team,
           sum(runs_total)::BIGINT AS final_score
    FROM balls GROUP BY ALL
), running AS (
    SELECT match_id, innings_number, over_number, 6 * (over_number::BIGINT + 1) AS bowled,
           (sum(sum(runs_total)) OVER so_far)::BIGINT AS current_score,
           (sum(sum(is_wicket)) OVER so_far)::BIGINT AS current_wickets,
           (sum(sum(runs_total)) OVER (so_far ROWS 2 PRECEDING))::BIGINT AS momentum_score
    FROM balls GROUP BY match_id, innings_number, over_number
    WINDOW so_far AS (PARTITION BY match_id, innings_number ORDER BY over_number)
), first_innings AS (
    SELECT match_id, final_score AS set_score FROM whole WHERE innings_number = 1
)
SELECT match_id, innings_number, over_number, batting_team,
       CASE WHEN over_number < 6 THEN 0 WHEN over_number >= 16 THEN 2 ELSE 1 END AS match_phase,
       current_score, current_wickets, 120 - bowled AS balls_remaining,
       if(innings_number = 1, 0, coalesce(set_score, 0) + 1) AS target, momentum_score,
       if(over_number = 5, current_score, 0) AS powerplay_score, final_score,
       if(bowled > 0, 6 * current_score / bowled, 0) AS current_run_rate,
       if(target <> 0 AND bowled < 120, 6 * (target - current_score) / balls_remaining, 0)
           AS required_run_rate,
       if(target <> 0 AND bowled < 120,
          (required_run_rate - current_run_rate) / (balls_remaining / 6), 0) AS pressure_index
FROM running
JOIN whole USING (match_id, innings_number)
LEFT JOIN first_innings USING (match_id)
