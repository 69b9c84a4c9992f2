-- uses: silver_deliveries, batting_cards
SELECT least(a.batting_position, b.batting_position) AS position_a,
       greatest(a.batting_position, b.batting_position) AS position_b,
       count(DISTINCT (d.match_id, d.innings_number)) AS partnerships, count(*) AS balls,
       sum(runs_total)::BIGINT AS runs, 6 * avg(runs_total) AS run_rate
FROM silver_deliveries AS d
JOIN batting_cards AS a
  ON a.match_id = d.match_id AND a.innings_number = d.innings_number AND a.player_name = batter
JOIN batting_cards AS b
  ON b.match_id = d.match_id AND b.innings_number = d.innings_number AND b.player_name = non_striker
WHERE batter <> non_striker
GROUP BY ALL
