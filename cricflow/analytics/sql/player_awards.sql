-- uses: silver_matches
SELECT player_name, count(DISTINCT match_id) AS awards, min(match_date) AS first_award_date,
       max(match_date) AS last_award_date
FROM player_of_match JOIN silver_matches USING (match_id)
WHERE player_name IS NOT NULL GROUP BY player_name
