-- uses: agg_player_batting, agg_player_bowling
WITH figures(name, metric, value) AS (
    SELECT player_name, 'total_runs', total_runs::DOUBLE FROM agg_player_batting
    UNION ALL SELECT player_name, 'batting_average', batting_average FROM agg_player_batting
    UNION ALL SELECT player_name, 'strike_rate', strike_rate FROM agg_player_batting
    UNION ALL SELECT player_name, 'form_index', form_index FROM agg_player_batting
    UNION ALL SELECT player_name, 'wickets_taken', wickets_taken FROM agg_player_bowling
    UNION ALL SELECT player_name, 'economy_rate', economy_rate FROM agg_player_bowling
), requests AS (
    SELECT *, unnest(['total_runs', 'batting_average', 'strike_rate', 'form_index',
                      'wickets_taken', 'economy_rate']) AS metric
    FROM stat_lookups WHERE kind = 'compare'
)
SELECT lookup_id, requests.metric, term AS player_a, other_term AS player_b,
       a.value AS value_a, b.value AS value_b
FROM requests
LEFT JOIN figures AS a ON a.name = term AND a.metric = requests.metric
LEFT JOIN figures AS b ON b.name = other_term AND b.metric = requests.metric
