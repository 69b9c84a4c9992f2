-- uses: player_balls, silver_matches
WITH played AS (
    SELECT player_name, match_id, match_date, sum(faced) AS faced, sum(scored) AS scored,
           sum(bowled) AS bowled, sum(conceded) AS conceded, sum(taken) AS taken
    FROM player_balls JOIN silver_matches USING (match_id)
    WHERE match_date IS NOT NULL GROUP BY ALL
)
SELECT player_name, match_id, match_date, scored::BIGINT AS match_runs,
       taken::BIGINT AS match_wickets, count(*) OVER previous AS prior_matches,
       coalesce(sum(scored) OVER previous, 0)::BIGINT AS runs_last5,
       coalesce(sum(taken) OVER previous, 0)::BIGINT AS wickets_last5,
       100 * sum(scored) OVER previous / nullif(sum(faced) OVER previous, 0) AS strike_rate_last5,
       6 * sum(conceded) OVER previous / nullif(sum(bowled) OVER previous, 0) AS economy_last5
FROM played
WINDOW previous AS (PARTITION BY player_name ORDER BY match_date, match_id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
