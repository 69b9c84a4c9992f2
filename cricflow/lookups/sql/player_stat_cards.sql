-- uses: stats_lookup, agg_player_batting, agg_player_bowling
WITH batting AS (
    SELECT lookup_id, career.* FROM stats_lookup
    LEFT JOIN (SELECT COLUMNS(*) AS "bat_\0" FROM agg_player_batting) AS career
           ON bat_player_name = matched_name
    WHERE section = 'batting'
), bowling AS (
    SELECT lookup_id, career.* FROM stats_lookup
    LEFT JOIN (SELECT COLUMNS(*) AS "bowl_\0" FROM agg_player_bowling) AS career
           ON bowl_player_name = matched_name
    WHERE section = 'bowling'
)
SELECT * FROM batting JOIN bowling USING (lookup_id)
