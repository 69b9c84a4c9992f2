-- uses: team_matches
SELECT match_id, team, match_date, count(*) OVER previous AS prior_matches,
       count(*) FILTER (winner = team) OVER previous AS prior_wins,
       100 * avg((winner = team)::INT) OVER previous AS win_rate_last5
FROM team_matches
WHERE match_date IS NOT NULL
WINDOW previous AS (PARTITION BY team ORDER BY match_date, match_id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
