-- uses: folded_lookups, silver_matches
WITH results AS MATERIALIZED (
    SELECT winner,
           translate(winner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS won,
           translate(toss_winner, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS tossed
    FROM silver_matches
)
SELECT lookup_id, winner, count(*) AS wins
FROM folded_lookups
JOIN results ON contains(won, term) OR (contains(tossed, term) AND contains(won, other_term))
WHERE kind = 'head_to_head' AND term <> '' AND other_term <> ''
GROUP BY ALL
