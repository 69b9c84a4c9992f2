-- uses: stream_running_totals, stream_dedupe_balls
WITH balls AS (
    SELECT *, wickets >= 10 OR legal_balls >= 120 AS is_spent,
           row_number() OVER (PARTITION BY match_id, innings_number
                              ORDER BY over_number, ball_in_over) AS n
    FROM stream_running_totals
    JOIN stream_dedupe_balls USING (match_id, innings_number, over_number, ball_in_over)
), one AS (
    SELECT match_id, score AS first_score, wickets AS first_wickets, score + 1 AS target
    FROM balls WHERE innings_number = 1
    QUALIFY n = coalesce(min(n) FILTER (is_spent) OVER (PARTITION BY match_id),
                         max(n) OVER (PARTITION BY match_id))
), chase AS (
    SELECT balls.*, is_spent OR score >= target AS ends
    FROM balls LEFT JOIN one USING (match_id) WHERE innings_number = 2
), two AS (
    SELECT * FROM chase
    QUALIFY n = coalesce(min(n) FILTER (ends) OVER (PARTITION BY match_id),
                         max(n) OVER (PARTITION BY match_id))
)
SELECT match_id, if(ends AND target IS NOT NULL, 'completed', 'live') AS status,
       first_score, first_wickets, target, score AS second_score, wickets AS second_wickets,
       CASE WHEN score >= target THEN batting_team
            WHEN ends AND score < target THEN bowling_team END AS winner,
       CASE WHEN score >= target THEN (10 - wickets) || ' wickets'
            WHEN ends AND score < target THEN (first_score - score) || ' runs' END AS win_margin
FROM one FULL JOIN two USING (match_id)
