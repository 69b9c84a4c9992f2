-- uses: team_matches
SELECT a.team AS team1, b.team AS team2, count(*) AS matches_played,
       count(*) FILTER (a.winner = a.team) AS team1_wins,
       count(*) FILTER (a.winner = b.team) AS team2_wins,
       count(*) FILTER (a.winner NOT IN (a.team, b.team)) AS other_results
FROM team_matches AS a JOIN team_matches AS b ON a.match_id = b.match_id AND a.team < b.team
GROUP BY ALL
