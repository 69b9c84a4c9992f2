-- uses: silver_deliveries
-- Each player's place in the order and runs, in every first and second innings they appear in.
WITH ends AS (
    SELECT match_id, innings_number, over_number, ball_in_over, row_id,
           unnest([0, 1]) AS crease, unnest([batter, non_striker]) AS player_name,
           unnest([runs_batter, 0]) AS runs
    FROM silver_deliveries WHERE innings_number IN (1, 2)
), moments AS (
    SELECT *, row_number() OVER (
               PARTITION BY match_id, innings_number
               ORDER BY over_number NULLS LAST, ball_in_over NULLS LAST, row_id, crease) AS moment
    FROM ends WHERE player_name IS NOT NULL
)
SELECT match_id, innings_number, player_name, sum(runs) AS runs,
       (row_number() OVER (PARTITION BY match_id, innings_number ORDER BY min(moment)))::INT
           AS batting_position
FROM moments GROUP BY match_id, innings_number, player_name
