-- uses: parsed_ball_messages
SELECT (row_number() OVER (ORDER BY message_id DESC))::INT AS position, message_id, match_id,
       over_number, ball_in_over, batting_team, batter, bowler, runs_total, is_wicket
FROM (FROM parsed_ball_messages ORDER BY message_id DESC LIMIT 20)
WHERE is_well_formed QUALIFY position <= 5
