-- uses: silver_matches, silver_innings
SELECT coalesce(season, 'Unknown') AS season,
       if(innings_number = 1, 'bat_first', 'chase') AS innings_order, count(*) AS matches_played,
       count(*) FILTER (team = winner) AS matches_won, 100 * avg((team = winner)::INT) AS win_pct
FROM silver_innings JOIN silver_matches USING (match_id)
WHERE innings_number IN (1, 2) AND team IS NOT NULL AND winner NOT IN ('No Result', '')
GROUP BY ALL
