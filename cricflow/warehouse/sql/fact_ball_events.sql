-- uses: ball_progression, silver_deliveries, silver_matches, team_matches, dim_teams, dim_players
SELECT b.match_id, b.innings_number, b.over_number, b.ball_in_over,
       dim_teams.team_name AS batting_team, side.opponent AS bowling_team, batter, bowler,
       dim_players.player_name AS non_striker, m.venue AS venue_name,
       CASE WHEN m.venue IS NOT NULL THEN m.city END AS city, m.match_date AS full_date,
       runs_batter, runs_extras, runs_total,
       (runs_batter = 4)::INT AS is_boundary_four, (runs_batter = 6)::INT AS is_boundary_six,
       (runs_total = 0)::INT AS is_dot_ball, is_wicket, wicket_kind,
       CASE WHEN extras_wides > 0 THEN 'wide' WHEN extras_noballs > 0 THEN 'noball'
            WHEN extras_byes > 0 THEN 'bye' WHEN extras_legbyes > 0 THEN 'legbye'
            WHEN extras_penalty > 0 THEN 'penalty' END AS extras_type,
       CASE WHEN b.over_number < 6 THEN 'powerplay' WHEN b.over_number >= 16 THEN 'death'
            ELSE 'middle' END AS match_phase,
       cumulative_score, cumulative_wickets, current_run_rate
FROM ball_progression AS p
JOIN silver_deliveries AS b ON b.row_id = p.row_id
JOIN silver_matches AS m ON m.match_id = b.match_id
LEFT JOIN team_matches AS side ON side.match_id = b.match_id AND side.team = b.batting_team
LEFT JOIN dim_teams ON dim_teams.team_name = b.batting_team
LEFT JOIN dim_players ON dim_players.player_name = b.non_striker
