-- uses: silver_deliveries
WITH opponents AS (
    SELECT bowler, batting_team AS opponent FROM silver_deliveries
    WHERE batting_team IS NOT NULL GROUP BY bowler, batting_team
    QUALIFY row_number() OVER (PARTITION BY bowler ORDER BY count(*) DESC, batting_team) = 1
)
SELECT bowler AS player_name, coalesce(opponent, 'Unknown') AS most_faced_team,
       count(DISTINCT match_id) AS matches_played, count(DISTINCT match_id) AS innings_bowled,
       count(*) AS balls_bowled, sum(runs_total)::BIGINT AS runs_conceded,
       sum(is_wicket)::BIGINT AS wickets_taken, 6 * avg(runs_total) AS economy_rate,
       coalesce(sum(runs_total) / nullif(sum(is_wicket), 0), 999) AS bowling_average,
       coalesce(count(*) / nullif(sum(is_wicket), 0), 999) AS bowling_strike_rate,
       100 * avg((runs_total = 0)::INT) AS dot_ball_pct,
       coalesce(6 * avg(runs_total) FILTER (over_number < 6), 0) AS powerplay_economy,
       coalesce(6 * avg(runs_total) FILTER (over_number >= 16), 0) AS death_economy
FROM silver_deliveries LEFT JOIN opponents USING (bowler)
WHERE bowler IS NOT NULL
GROUP BY bowler, opponent
