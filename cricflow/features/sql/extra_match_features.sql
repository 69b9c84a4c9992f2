-- uses: over_snapshots, silver_matches, silver_innings, team_matches, agg_team_performance
WITH batted AS (
    SELECT DISTINCT s.match_id, s.innings_number, s.batting_team, side.opponent, m.venue,
           m.match_date
    FROM over_snapshots AS s
    JOIN silver_matches AS m ON m.match_id = s.match_id
    LEFT JOIN team_matches AS side ON side.match_id = s.match_id AND side.team = s.batting_team
), history AS (
    SELECT match_id, innings_number, opponent,
           (SELECT count(*) FROM team_matches AS past
            WHERE past.team = batted.batting_team AND past.opponent = batted.opponent
              AND past.winner = past.team AND past.match_date < batted.match_date) AS wins,
           (SELECT avg(total_runs) FROM silver_innings JOIN silver_matches AS past USING (match_id)
            WHERE team = batted.batting_team AND silver_innings.innings_number IN (1, 2)
              AND past.venue = batted.venue AND past.match_date < batted.match_date) AS average
    FROM batted
), overs AS (
    SELECT *, current_wickets - lag(current_wickets, 1, 0) OVER (
               PARTITION BY match_id, innings_number ORDER BY over_number) AS fell
    FROM over_snapshots
)
SELECT match_id, innings_number, over_number, opponent AS bowling_team,
       coalesce(win_pct, 50) AS team_bowl_win_rate, wins AS head_to_head_wins,
       average AS team_avg_score_venue,
       if(over_number = 5, current_wickets, 0) AS powerplay_wickets,
       momentum_score / (1 + sum(fell) OVER (
           PARTITION BY match_id, innings_number ORDER BY over_number ROWS 2 PRECEDING))
           AS momentum_per_wicket
FROM overs
JOIN history USING (match_id, innings_number)
LEFT JOIN agg_team_performance ON team_name = opponent
