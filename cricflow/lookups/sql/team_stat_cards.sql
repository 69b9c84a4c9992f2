-- uses: stats_lookup, agg_team_performance
SELECT lookup_id, record.* FROM stats_lookup
LEFT JOIN (SELECT COLUMNS(*) AS "record_\0" FROM agg_team_performance) AS record
       ON record_team_name = matched_name
WHERE section = 'team'
