-- uses: silver_deliveries, silver_matches
WITH balls AS (
    SELECT batter, wicket_player_out, runs_batter, venue AS venue_name
    FROM silver_deliveries JOIN silver_matches USING (match_id) WHERE venue IS NOT NULL
), batted AS (
    SELECT batter AS player_name, venue_name, sum(runs_batter)::BIGINT AS total_runs,
           count(*) AS balls_faced
    FROM balls WHERE batter IS NOT NULL GROUP BY ALL
), outs AS (
    SELECT wicket_player_out AS player_name, venue_name, count(*) AS times FROM balls GROUP BY ALL
)
SELECT batted.*, coalesce(times, 0) AS dismissals,
       total_runs / coalesce(times, 1) AS batting_average
FROM batted LEFT JOIN outs USING (player_name, venue_name)
