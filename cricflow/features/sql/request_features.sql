-- uses: agg_team_performance
WITH states AS (
    SELECT request_id, batting_team, coalesce(innings_number, 1) AS innings,
           coalesce(over_number, 10) AS overs, coalesce(current_score, 80)::BIGINT AS score,
           coalesce(current_wickets, 2)::BIGINT AS fallen,
           coalesce(target_runs, 0)::BIGINT AS target, 120 - 6 * overs::BIGINT AS remaining,
           if(overs > 0, score / overs, 0) AS rate,
           if(target <> 0 AND remaining > 0, 6 * (target - score) / remaining, 0) AS required,
           if(innings = 2, (required - rate) / greatest(remaining / 6, 1), 0) AS pressure
    FROM prediction_requests
)
SELECT request_id, try(innings - 1) AS innings_number_enc, overs AS over_number,
       CASE WHEN overs < 6 THEN 0 WHEN overs >= 16 THEN 2 ELSE 1 END AS match_phase,
       score AS current_score, fallen AS current_wickets,
       round_even(round(100 * rate, 7), 0) / 100 AS current_run_rate,
       round_even(round(100 * required, 7), 0) / 100 AS required_run_rate,
       remaining AS balls_remaining, coalesce(win_pct, 50) AS bat_team_win_rate,
       155::DOUBLE AS venue_avg_score, 1 AS toss_winner_batting, target,
       round_even(round(1e4 * pressure, 7), 0) / 1e4 AS pressure_index, 0::BIGINT AS momentum_score
FROM states LEFT JOIN agg_team_performance ON team_name = batting_team
