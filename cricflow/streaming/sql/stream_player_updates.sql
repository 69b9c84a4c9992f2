-- uses: stream_dedupe_balls
WITH batted AS (
    SELECT match_id, innings_number, batter AS player_name, count(*) AS faced,
           sum(runs_batter)::BIGINT AS scored, count(*) FILTER (runs_batter = 4) AS fours,
           count(*) FILTER (runs_batter = 6) AS sixes
    FROM stream_dedupe_balls WHERE batter IS NOT NULL GROUP BY ALL
), bowled AS (
    SELECT match_id, innings_number, bowler AS player_name, count(*) AS sent,
           sum(runs_total)::BIGINT AS conceded, count(*) FILTER (is_wicket) AS taken
    FROM stream_dedupe_balls WHERE bowler IS NOT NULL GROUP BY ALL
)
SELECT match_id, innings_number, player_name, coalesce(faced, 0) AS balls_faced,
       coalesce(scored, 0) AS runs, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       coalesce(sent, 0) AS balls_bowled, coalesce(conceded, 0) AS runs_conceded,
       coalesce(taken, 0) AS wickets_taken
FROM batted FULL JOIN bowled USING (match_id, innings_number, player_name)
