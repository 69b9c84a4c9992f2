-- uses: team_matches
SELECT team AS team_name, venue AS venue_name, count(*) AS matches_played,
       count(*) FILTER (winner = team) AS matches_won, 100 * avg((winner = team)::INT) AS win_pct
FROM team_matches WHERE venue IS NOT NULL GROUP BY ALL
