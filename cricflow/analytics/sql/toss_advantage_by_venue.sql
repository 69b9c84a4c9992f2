-- uses: silver_matches
SELECT venue AS venue_name, count(*) AS matches_played,
       count(*) FILTER (winner = toss_winner) AS toss_winner_wins,
       100 * avg((winner = toss_winner)::INT) AS toss_win_pct
FROM silver_matches
WHERE venue IS NOT NULL AND toss_winner <> '' AND winner NOT IN ('No Result', '')
GROUP BY venue
