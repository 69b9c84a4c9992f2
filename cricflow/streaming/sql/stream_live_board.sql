-- uses: parsed_ball_messages
SELECT match_id, if(match_complete, 'completed', 'live') AS status, batting_team, bowling_team,
       score, wickets, over_number || '.' || ball_in_over AS overs, run_rate, target,
       list(message_id) OVER (in_order ROWS 4 PRECEDING) AS recent_message_ids
FROM parsed_ball_messages
WHERE match_id IS NOT NULL AND over_number IS NOT NULL AND ball_in_over IS NOT NULL
WINDOW in_order AS (PARTITION BY match_id
                    ORDER BY innings_number NULLS FIRST, over_number, ball_in_over, message_id)
QUALIFY lead(message_id) OVER in_order IS NULL
