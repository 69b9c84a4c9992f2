-- uses: player_balls
SELECT player_name,
       CASE WHEN over_number < 6 THEN 'powerplay' WHEN over_number >= 16 THEN 'death'
            ELSE 'middle' END AS match_phase,
       sum(faced)::BIGINT AS balls_faced, sum(scored)::BIGINT AS runs,
       100 * sum(scored) / greatest(sum(faced), 1) AS strike_rate,
       100 * sum(boundaries) / greatest(sum(faced), 1) AS boundary_pct,
       sum(bowled)::BIGINT AS balls_bowled, sum(taken)::BIGINT AS wickets_taken,
       6 * sum(conceded) / greatest(sum(bowled), 1) AS economy_rate
FROM player_balls GROUP BY ALL
