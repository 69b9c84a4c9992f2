-- uses: agg_player_batting, agg_player_bowling
SELECT player_name, coalesce(bat.team_name, '') AS team_name,
       coalesce(bat.matches_played, 0) AS matches_played,
       coalesce(total_runs, 0) AS total_runs, coalesce(balls_faced, 0) AS balls_faced,
       coalesce(batting_average, 0) AS batting_average, coalesce(strike_rate, 0) AS strike_rate,
       coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       coalesce(bat.dot_ball_pct, 0) AS dot_ball_pct, coalesce(boundary_pct, 0) AS boundary_pct,
       coalesce(powerplay_sr, 0) AS powerplay_sr, coalesce(death_sr, 0) AS death_sr,
       coalesce(consistency_score, 0) AS consistency_score, coalesce(form_index, 0) AS form_index,
       coalesce(most_faced_team, '') AS bowl_team, coalesce(bowl.matches_played, 0) AS bowl_matches,
       coalesce(balls_bowled, 0) AS balls_bowled, coalesce(runs_conceded, 0) AS runs_conceded,
       coalesce(wickets_taken, 0) AS wickets_taken, coalesce(economy_rate, 0) AS economy_rate,
       coalesce(bowling_average, 0) AS bowling_average,
       coalesce(bowling_strike_rate, 0) AS bowling_strike_rate,
       coalesce(bowl.dot_ball_pct, 0) AS bowl_dot_pct,
       coalesce(powerplay_economy, 0) AS powerplay_economy,
       coalesce(death_economy, 0) AS death_economy,
       coalesce(nullif(bat.team_name, ''), most_faced_team, '') AS team,
       CASE WHEN bat.total_runs > 50 AND bowl.wickets_taken > 5 THEN 'allrounder'
            WHEN bowl.wickets_taken > 5 THEN 'bowler' ELSE 'batter' END AS role
FROM (FROM agg_player_batting WHERE matches_played >= 5) AS bat
FULL JOIN (FROM agg_player_bowling WHERE matches_played >= 5) AS bowl USING (player_name)
