-- uses: silver_matches, silver_innings, team_matches, dim_teams
WITH sides AS (
    SELECT match_id, min(team) AS team1, nullif(max(team), min(team)) AS team2
    FROM team_matches GROUP BY match_id
), cards AS (
    SELECT * FROM silver_innings WHERE innings_number IN (1, 2)
    QUALIFY innings_number = min(innings_number) OVER (PARTITION BY match_id, team)
)
SELECT m.match_id, team1, team2, won.team_name AS winner, tossed.team_name AS toss_winner,
       opened.team_name AS first_bat_team, venue AS venue_name,
       CASE WHEN venue IS NOT NULL THEN city END AS city, match_date AS full_date,
       season, event_name, toss_decision, result_type, result_margin, result_method,
       one.total_runs AS team1_score, one.total_wickets AS team1_wickets,
       one.total_balls / 6 AS team1_overs,
       two.total_runs AS team2_score, two.total_wickets AS team2_wickets,
       two.total_balls / 6 AS team2_overs,
       (won.team_name = opened.team_name)::INT AS first_bat_won
FROM silver_matches AS m
LEFT JOIN sides ON sides.match_id = m.match_id
LEFT JOIN cards AS one ON one.match_id = m.match_id AND one.team = team1
LEFT JOIN cards AS two ON two.match_id = m.match_id AND two.team = team2
LEFT JOIN cards AS opening ON opening.match_id = m.match_id AND opening.innings_number = 1
LEFT JOIN dim_teams AS won ON won.team_name = m.winner
LEFT JOIN dim_teams AS tossed ON tossed.team_name = m.toss_winner
LEFT JOIN dim_teams AS opened ON opened.team_name = opening.team
