SELECT match_id, innings_number, over_number, ball_in_over,
       * EXCLUDE (match_id, innings_number, over_number, ball_in_over)
FROM live_balls
WHERE match_id IS NOT NULL AND innings_number IS NOT NULL AND over_number IS NOT NULL
  AND ball_in_over IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY match_id, innings_number, over_number, ball_in_over)
