-- uses: silver_matches
WITH kept AS (
    SELECT * FROM deliveries
    WHERE match_id IN (SELECT match_id FROM silver_matches)
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY match_id, innings_number, over_number, ball_in_over, batter, bowler)
), dismissals AS (
    SELECT * FROM wickets
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY match_id, innings_number, over_number, ball_in_over)
)
SELECT b.row_id, b.match_id, b.innings_number, b.over_number, b.ball_in_over,
       batting_team, batter, bowler, non_striker,
       least(coalesce(runs_batter, 0), 6) AS runs_batter,
       coalesce(runs_extras, 0) AS runs_extras,
       coalesce(runs_total, 0) AS runs_total,
       coalesce(extras_byes, 0) AS extras_byes,
       coalesce(extras_legbyes, 0) AS extras_legbyes,
       coalesce(extras_noballs, 0) AS extras_noballs,
       coalesce(extras_wides, 0) AS extras_wides,
       coalesce(extras_penalty, 0) AS extras_penalty,
       (d.row_id IS NOT NULL)::INT AS is_wicket,
       kind AS wicket_kind, player_out AS wicket_player_out, fielders AS wicket_fielders
FROM kept AS b
LEFT JOIN dismissals AS d
       ON b.match_id = d.match_id
      AND b.innings_number IS NOT DISTINCT FROM d.innings_number
      AND b.over_number IS NOT DISTINCT FROM d.over_number
      AND b.ball_in_over IS NOT DISTINCT FROM d.ball_in_over
