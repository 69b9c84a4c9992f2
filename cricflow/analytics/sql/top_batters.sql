-- uses: agg_player_batting
SELECT (row_number() OVER (ORDER BY total_runs DESC, player_name))::INT AS position,
       player_name, team_name, matches_played, total_runs, highest_score, batting_average,
       strike_rate, powerplay_sr, death_sr
FROM agg_player_batting QUALIFY position <= 20
