-- uses: stream_dedupe_balls
SELECT match_id, innings_number, over_number, ball_in_over,
       coalesce(sum(runs_total) OVER so_far, 0)::BIGINT AS score,
       count(*) FILTER (is_wicket) OVER so_far AS wickets,
       count(*) FILTER (coalesce(extras_type, '') NOT IN ('wide', 'noball')) OVER so_far
           AS legal_balls,
       if(legal_balls > 0, round_even(600 * score / legal_balls, 0) / 100, 0) AS run_rate
FROM stream_dedupe_balls
WINDOW so_far AS (PARTITION BY match_id, innings_number ORDER BY over_number, ball_in_over)
