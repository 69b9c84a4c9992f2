-- uses: agg_player_batting, agg_player_bowling
SELECT player_name, batting_average, economy_rate,
       coalesce((batting_average - avg(batting_average) OVER ())
                / nullif(stddev_pop(batting_average) OVER (), 0), 0) AS batting_z,
       coalesce((avg(economy_rate) OVER () - economy_rate)
                / nullif(stddev_pop(economy_rate) OVER (), 0), 0) AS bowling_z,
       batting_z + bowling_z AS impact_index
FROM agg_player_batting AS bat JOIN agg_player_bowling AS bowl USING (player_name)
WHERE bat.matches_played >= 5 AND bowl.matches_played >= 5
