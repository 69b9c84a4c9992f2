-- uses: silver_matches
-- Each cleaned match once for every team listed for it, with the opponent if there is just one.
WITH sides AS (
    SELECT DISTINCT match_id, team FROM match_teams WHERE team IS NOT NULL
)
SELECT team, silver_matches.*,
       (SELECT min(other.team) FROM sides AS other
        WHERE other.match_id = sides.match_id AND other.team <> sides.team
        HAVING count(*) = 1) AS opponent
FROM sides JOIN silver_matches ON sides.match_id = silver_matches.match_id
