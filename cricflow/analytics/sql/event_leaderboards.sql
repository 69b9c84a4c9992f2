-- uses: player_balls, silver_matches
WITH entries AS (
    SELECT event_name, if(faced = 1, 'batting', 'bowling') AS board, player_name,
           sum(scored + taken)::BIGINT AS total, count(*) AS balls
    FROM player_balls JOIN silver_matches USING (match_id) GROUP BY ALL
)
SELECT event_name, board,
       (row_number() OVER (PARTITION BY event_name, board ORDER BY total DESC, player_name))::INT
           AS position,
       player_name, total, balls
FROM entries QUALIFY position <= 10
