-- uses: silver_matches, silver_innings, dim_venues
WITH cases AS (
    SELECT [avg_first_innings_score, one.total_runs, two.total_runs,
            one.total_runs::BIGINT + two.total_runs] AS x
    FROM silver_matches AS m
    JOIN dim_venues AS v ON v.venue_name = m.venue AND v.city = m.city
    JOIN silver_innings AS one ON one.match_id = m.match_id AND one.innings_number = 1
    JOIN silver_innings AS two ON two.match_id = m.match_id AND two.innings_number = 2
), measures(n, name) AS (
    VALUES (1, 'venue_average'), (2, 'first_innings'), (3, 'second_innings'), (4, 'match_total')
)
SELECT a.name AS measure_a, b.name AS measure_b, count(x) AS case_count,
       CASE WHEN count(DISTINCT x[a.n]) > 1 AND count(DISTINCT x[b.n]) > 1
            THEN corr(x[a.n], x[b.n]) END AS correlation
FROM measures AS a JOIN measures AS b ON a.n < b.n LEFT JOIN cases ON true
GROUP BY a.name, b.name
