-- uses: parsed_ball_messages
SELECT message_id,
       if(match_id IS NULL OR over_number IS NULL OR ball_in_over IS NULL, 'failed', 'pending')
           AS status,
       CASE WHEN NOT is_well_formed THEN 'malformed' WHEN status = 'failed' THEN 'missing_field'
       END AS reason,
       'stream' AS source,
       CASE WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(clock || '+00' AS TIMESTAMPTZ) END AS event_ts,
       match_id, innings_number, over_number, ball_in_over, batting_team, bowling_team, batter,
       bowler, runs_batter, runs_extras, runs_total, extras_type, is_wicket, wicket_kind
FROM parsed_ball_messages
