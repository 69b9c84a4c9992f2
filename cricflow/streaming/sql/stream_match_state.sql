-- uses: stream_running_totals, stream_dedupe_balls
WITH latest AS (
    SELECT * FROM stream_running_totals
    JOIN stream_dedupe_balls USING (match_id, innings_number, over_number, ball_in_over)
    QUALIFY row_number() OVER (PARTITION BY match_id, innings_number
                               ORDER BY over_number DESC, ball_in_over DESC) = 1
), targets AS (
    SELECT match_id, 2 AS innings_number, score + 1 AS target
    FROM latest WHERE latest.innings_number = 1
)
SELECT match_id, innings_number, batting_team, bowling_team, score, wickets, legal_balls,
       (legal_balls // 6) || '.' || (legal_balls % 6) AS overs,
       120 - legal_balls AS balls_remaining, run_rate,
       CASE WHEN legal_balls < 36 THEN 'powerplay' WHEN legal_balls >= 96 THEN 'death'
            ELSE 'middle' END AS match_phase,
       target,
       CASE WHEN target IS NULL THEN 0 WHEN legal_balls >= 120 THEN 999
            ELSE round_even(600 * (target - score) / balls_remaining, 0) / 100
       END AS required_run_rate
FROM latest LEFT JOIN targets USING (match_id, innings_number)
