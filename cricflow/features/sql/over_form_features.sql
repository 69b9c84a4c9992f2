-- uses: over_snapshots, silver_deliveries, silver_matches, team_form_asof, player_form_asof
WITH styles AS (
    SELECT player_name AS bowler, bowling_style FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY player_name
                               ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
), dated AS MATERIALIZED (
    SELECT silver_deliveries.*, coalesce(bowling_style, 'unknown') AS style,
           dense_rank() OVER (ORDER BY match_date, match_id) AS turn
    FROM silver_deliveries JOIN silver_matches USING (match_id) LEFT JOIN styles USING (bowler)
    WHERE match_date IS NOT NULL
), closing AS MATERIALIZED (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY match_id, innings_number, over_number
                               ORDER BY ball_in_over DESC NULLS LAST, row_id DESC) = 1
), faced AS (
    SELECT c.row_id, sum(e.runs_batter) AS runs,
           100 * avg(e.runs_batter) FILTER (e.style = c.style) AS against_style
    FROM closing c JOIN dated e ON e.batter = c.batter AND e.turn < c.turn
    GROUP BY ALL
), dismissed AS (
    SELECT c.row_id, count(*) AS outs
    FROM closing c JOIN dated e ON e.wicket_player_out = c.batter AND e.turn < c.turn
    GROUP BY ALL
)
SELECT c.match_id, c.innings_number, c.over_number, c.batter, c.bowler,
       t.win_rate_last5 AS team_win_rate_last5, faced.runs / coalesce(outs, 1) AS batter_average,
       bat.strike_rate_last5 AS batter_sr_last5, against_style AS batter_vs_style_sr,
       bowl.economy_last5 AS bowler_economy_last5, bowl.wickets_last5 AS bowler_wickets_last5
FROM closing c
JOIN over_snapshots s USING (match_id, innings_number, over_number)
LEFT JOIN faced ON faced.row_id = c.row_id
LEFT JOIN dismissed ON dismissed.row_id = c.row_id
LEFT JOIN team_form_asof t ON t.match_id = c.match_id AND t.team = s.batting_team
LEFT JOIN player_form_asof bat ON bat.match_id = c.match_id AND bat.player_name = c.batter
LEFT JOIN player_form_asof bowl ON bowl.match_id = c.match_id AND bowl.player_name = c.bowler
