-- uses: match_features
WITH complete AS (
    SELECT match_id, innings_number, over_number AS over_key, match_winner, innings_number_enc,
           over_number, match_phase, current_score, current_wickets, current_run_rate,
           required_run_rate, balls_remaining, bat_team_win_rate, venue_avg_score,
           toss_winner_batting, target, pressure_index, momentum_score
    FROM match_features WHERE venue_avg_score IS NOT NULL
)
SELECT match_id, innings_number, over_key AS over_number, match_winner,
       coalesce(
           (COLUMNS(* EXCLUDE (match_id, innings_number, over_key, match_winner))
            - avg(COLUMNS(* EXCLUDE (match_id, innings_number, over_key, match_winner))) OVER ())
           / nullif(stddev_pop(
               COLUMNS(* EXCLUDE (match_id, innings_number, over_key, match_winner))) OVER (), 0),
           0) AS "z_\0"
FROM complete
