-- uses: team_matches, silver_innings
WITH results AS (
    SELECT team, count(*) AS played, count(*) FILTER (winner = team) AS won,
           count(*) FILTER (toss_winner = team) AS tosses
    FROM team_matches GROUP BY team
), batting AS (
    SELECT team, avg(total_runs) AS score,
           avg(6e0 * total_runs / total_balls) FILTER (total_balls > 0) AS rate,
           avg((winner = team)::INT) FILTER (innings_number = 1) AS won_first,
           avg((winner = team)::INT) FILTER (innings_number = 2) AS won_second
    FROM team_matches JOIN silver_innings USING (match_id, team) GROUP BY team
)
SELECT team AS team_name, played AS matches_played, won AS matches_won,
       played - won AS matches_lost,
       round_even(1e4 * won / played, 0) / 100 AS win_pct,
       coalesce(round_even(round(100 * score, 7), 0) / 100, 0) AS avg_score_batting,
       coalesce(round_even(round(100 * rate, 7), 0) / 100, 0) AS avg_run_rate,
       round_even(1e4 * tosses / played, 0) / 100 AS toss_win_pct,
       coalesce(round_even(round(1e4 * won_first, 7), 0) / 100, 0) AS bat_first_win_pct,
       coalesce(round_even(round(1e4 * won_second, 7), 0) / 100, 0) AS chase_win_pct
FROM results LEFT JOIN batting USING (team)
