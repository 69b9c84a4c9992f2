-- uses: folded_lookups, agg_player_batting, agg_player_bowling, agg_team_performance
WITH records(section, name, matches_played, total, rate) AS (
    SELECT 'batting', player_name, matches_played, total_runs, strike_rate FROM agg_player_batting
    UNION ALL
    SELECT 'bowling', player_name, matches_played, wickets_taken, economy_rate
    FROM agg_player_bowling
    UNION ALL
    SELECT 'team', team_name, matches_played, matches_won, win_pct FROM agg_team_performance
), folded AS MATERIALIZED (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM records
), requests AS (
    SELECT lookup_id, term, unnest(if(kind = 'team', ['team'], ['batting', 'bowling'])) AS section
    FROM folded_lookups WHERE kind IN ('player', 'team')
)
SELECT lookup_id, requests.section, name AS matched_name, matches_played, total, rate
FROM requests LEFT JOIN folded ON folded.section = requests.section AND contains(text, term)
QUALIFY row_number() OVER (PARTITION BY lookup_id, requests.section ORDER BY name) = 1
