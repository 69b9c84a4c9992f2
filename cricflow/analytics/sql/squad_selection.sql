-- uses: agg_team_performance, agg_player_batting, agg_player_bowling
WITH pools AS (
    SELECT 'batter' AS unit, 7 AS size, 20 AS reserves, player_name, team_name AS own_team,
           total_runs AS total
    FROM agg_player_batting WHERE matches_played >= 5
    UNION ALL
    SELECT 'bowler', 5, 15, player_name, team_name, wickets_taken
    FROM agg_player_bowling AS bowl LEFT JOIN agg_player_batting USING (player_name)
    WHERE bowl.matches_played >= 5
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY total DESC, player_name) AS place
    FROM pools
), candidates AS (
    SELECT team_name, ranked.*, own_team IS DISTINCT FROM team_name AS is_backfill
    FROM agg_team_performance JOIN ranked ON own_team = team_name OR place <= reserves
    WHERE matches_played >= 10
)
SELECT team_name, unit,
       (row_number() OVER (PARTITION BY team_name, unit ORDER BY is_backfill, place))::INT AS slot,
       player_name, total, is_backfill
FROM candidates QUALIFY slot <= size
