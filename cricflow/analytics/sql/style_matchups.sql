-- uses: silver_deliveries
WITH styles AS (
    SELECT player_name AS name, batting_style, bowling_style FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY player_name
                               ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
), duels(player_name, side, style, scored, fell) AS (
    SELECT batter, 'batting', bowling_style, runs_batter, wicket_player_out = batter
    FROM silver_deliveries LEFT JOIN styles ON name = bowler
    UNION ALL
    SELECT bowler, 'bowling', batting_style, runs_total, wicket_player_out = batter
    FROM silver_deliveries LEFT JOIN styles ON name = batter
)
SELECT player_name, side, coalesce(style, 'unknown') AS opponent_style, count(*) AS balls,
       sum(scored)::BIGINT AS runs, count(*) FILTER (fell) AS wickets,
       100 * avg(scored) AS runs_per_100_balls
FROM duels WHERE player_name IS NOT NULL GROUP BY ALL
