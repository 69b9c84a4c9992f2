SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       match_id, innings_number, over_number, ball_in_over, count(*) AS copies,
       count(DISTINCT (batter, bowler, runs_batter, runs_extras, runs_total)) AS variants
FROM deliveries
GROUP BY match_id, innings_number, over_number, ball_in_over
HAVING count(*) > 1
