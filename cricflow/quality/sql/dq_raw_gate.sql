WITH rules(check_name, severity, observed) AS (
    SELECT 'null_match_id', 'FAIL', count(*) FROM deliveries WHERE match_id IS NULL
    UNION ALL
    SELECT 'runs_range', 'WARN', count(*) FROM deliveries WHERE runs_batter NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT 'over_range', 'WARN', count(*) FROM deliveries WHERE over_number NOT BETWEEN 0 AND 19
    UNION ALL
    SELECT 'duplicate_balls', 'WARN', count(*)
    FROM (SELECT 1 FROM deliveries
          GROUP BY match_id, innings_number, over_number, ball_in_over HAVING count(*) > 1)
    UNION ALL
    SELECT 'orphan_matches', 'FAIL', count(DISTINCT match_id)
    FROM deliveries ANTI JOIN matches USING (match_id)
)
SELECT check_name, if(observed = 0, 'PASS', severity) AS status, observed
FROM (FROM rules
      UNION ALL
      SELECT 'gate', 'FAIL', count(*) FROM rules WHERE severity = 'FAIL' AND observed > 0)
