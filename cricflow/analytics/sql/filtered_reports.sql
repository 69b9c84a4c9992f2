-- uses: silver_deliveries, silver_matches, team_matches
WITH choices AS (
    SELECT match_id, event_name AS event, NULL AS team_name, year(match_date)::INT AS held
    FROM silver_matches
    UNION ALL
    SELECT match_id, event_name, team, year(match_date)::INT FROM team_matches
), filters AS (
    SELECT match_id, event AS event_name, team_name, held AS "year" FROM choices
    UNION SELECT match_id, NULL, team_name, held FROM choices
    UNION SELECT match_id, event, team_name, NULL FROM choices
    UNION SELECT match_id, NULL, team_name, NULL FROM choices
), entries AS (
    SELECT filters.*, 'batting' AS board, batter AS name, runs_batter AS amount
    FROM filters JOIN silver_deliveries USING (match_id)
    WHERE team_name IS NULL OR batting_team = team_name
    UNION ALL
    SELECT filters.*, 'bowling', bowler, is_wicket
    FROM filters JOIN silver_deliveries USING (match_id)
    WHERE team_name IS NULL OR batting_team <> team_name
    UNION ALL
    SELECT filters.*, 'standings', team, (winner = team)::INT
    FROM filters JOIN team_matches USING (match_id)
    WHERE team_name IS NULL OR team = team_name
), totals AS (
    SELECT event_name, team_name, "year", board, name, sum(amount)::BIGINT AS total,
           count(*) AS played
    FROM entries WHERE name IS NOT NULL GROUP BY ALL
)
SELECT event_name, team_name, "year", board,
       row_number() OVER (
           PARTITION BY event_name, team_name, "year", board
           ORDER BY total / if(board = 'standings', played, 1) DESC, name)::INT AS "position",
       name, total, played
FROM totals
QUALIFY board = 'standings' OR "position" <= 10
