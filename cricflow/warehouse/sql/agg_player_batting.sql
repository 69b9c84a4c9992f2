-- uses: silver_deliveries, batting_milestones, batting_form
WITH totals AS (
    SELECT batter AS player_name, sum(runs_batter)::BIGINT AS total_runs, count(*) AS balls_faced,
           count(*) FILTER (runs_batter = 4) AS fours, count(*) FILTER (runs_batter = 6) AS sixes,
           100 * avg((runs_batter = 0)::INT) AS dot_ball_pct,
           coalesce(100 * avg(runs_batter) FILTER (over_number < 6), 0) AS powerplay_sr,
           coalesce(100 * avg(runs_batter) FILTER (over_number >= 16), 0) AS death_sr
    FROM silver_deliveries GROUP BY batter
), outs AS (
    SELECT wicket_player_out AS player_name, count(*) AS dismissals
    FROM silver_deliveries GROUP BY ALL
), teams AS (
    SELECT batter AS player_name, batting_team FROM silver_deliveries
    WHERE batting_team IS NOT NULL GROUP BY batter, batting_team
    QUALIFY row_number() OVER (PARTITION BY batter ORDER BY count(*) DESC, batting_team) = 1
)
SELECT player_name, coalesce(batting_team, 'Unknown') AS team_name,
       matches_played, matches_played AS innings_batted, total_runs, balls_faced,
       total_runs / coalesce(dismissals, 1) AS batting_average,
       100 * total_runs / balls_faced AS strike_rate, highest_score, fours, sixes, dot_ball_pct,
       100 * (fours + sixes) / balls_faced AS boundary_pct,
       powerplay_sr, death_sr, consistency_score, form_index
FROM totals
JOIN batting_milestones USING (player_name)
JOIN batting_form USING (player_name)
LEFT JOIN outs USING (player_name)
LEFT JOIN teams USING (player_name)
