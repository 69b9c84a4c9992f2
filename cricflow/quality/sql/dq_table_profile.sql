WITH filled AS (
    UNPIVOT (
        SELECT 'matches' AS table_name, count(COLUMNS(*)) FROM matches
        UNION ALL BY NAME SELECT 'deliveries' AS table_name, count(COLUMNS(*)) FROM deliveries
        UNION ALL BY NAME SELECT 'innings' AS table_name, count(COLUMNS(*)) FROM innings
        UNION ALL BY NAME SELECT 'wickets' AS table_name, count(COLUMNS(*)) FROM wickets
        UNION ALL BY NAME SELECT 'match_teams' AS table_name, count(COLUMNS(*)) FROM match_teams
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled_rows
), sizes(table_name, row_count, distinct_rows) AS (
    SELECT 'matches', (SELECT count(*) FROM matches), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM matches)
    UNION ALL
    SELECT 'deliveries', (SELECT count(*) FROM deliveries), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM deliveries)
    UNION ALL
    SELECT 'innings', (SELECT count(*) FROM innings), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM innings)
    UNION ALL
    SELECT 'wickets', (SELECT count(*) FROM wickets), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM wickets)
    UNION ALL
    SELECT 'match_teams', (SELECT count(*) FROM match_teams), count(*)
    FROM (SELECT DISTINCT * FROM match_teams)
)
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_count,
       100 * (row_count - filled_rows) / greatest(row_count, 1) AS null_pct,
       100 * (row_count - distinct_rows) / greatest(row_count, 1) AS duplicate_pct
FROM filled JOIN sizes USING (table_name)
