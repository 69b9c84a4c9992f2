SELECT (row_number() OVER (ORDER BY match_id DESC, batting_team NULLS LAST))::INT AS position,
       match_id, batting_team, coalesce(sum(runs_total), 0)::BIGINT AS total_runs,
       count(*) FILTER (is_wicket) AS total_wickets, max(over_number) AS last_over
FROM live_balls WHERE match_id IS NOT NULL
GROUP BY match_id, batting_team QUALIFY position <= 4
