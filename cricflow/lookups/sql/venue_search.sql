-- uses: folded_lookups, venue_ranking
WITH grounds AS MATERIALIZED (
    SELECT *, translate(venue_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS text
    FROM venue_ranking
)
SELECT lookup_id, venue_name, city, matches_played, avg_first_innings_score,
       avg_second_innings_score
FROM folded_lookups
JOIN grounds ON CASE WHEN term <> '' THEN contains(text, term) ELSE position <= 10 END
WHERE kind = 'venue'
