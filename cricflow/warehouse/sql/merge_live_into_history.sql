-- uses: silver_deliveries, stream_dedupe_balls
SELECT 'batch' AS source, row_id, match_id, innings_number, over_number, ball_in_over,
       batting_team, batter, bowler, non_striker, runs_batter, runs_extras, runs_total,
       is_wicket, wicket_kind, wicket_player_out
FROM silver_deliveries
UNION ALL
SELECT 'stream', row_id, match_id, innings_number, over_number, ball_in_over,
       batting_team, batter, bowler, NULL, runs_batter, runs_extras, runs_total,
       (is_wicket IS TRUE)::INT, wicket_kind, NULL
FROM stream_dedupe_balls
ANTI JOIN silver_deliveries USING (match_id, innings_number, over_number, ball_in_over)
