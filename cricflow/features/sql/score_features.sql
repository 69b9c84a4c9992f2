-- uses: match_features
SELECT match_id, innings_number, over_number, current_score, current_wickets, current_run_rate,
       match_phase, bat_team_win_rate, venue_avg_score, final_score
FROM match_features
WHERE innings_number = 1 AND over_number IN (5, 9, 14)
