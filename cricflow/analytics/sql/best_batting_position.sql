-- uses: batting_cards
SELECT player_name, batting_position, count(*) AS innings_count, sum(runs)::BIGINT AS total_runs,
       sum(runs) / count(*) AS mean_runs,
       row_number() OVER (PARTITION BY player_name
                          ORDER BY sum(runs) / count(*) DESC, batting_position) = 1 AS is_best
FROM batting_cards GROUP BY player_name, batting_position
