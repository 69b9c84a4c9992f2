-- uses: agg_player_bowling
SELECT (row_number() OVER (ORDER BY wickets_taken DESC, player_name))::INT AS position,
       player_name, most_faced_team, matches_played, wickets_taken, economy_rate, bowling_average,
       powerplay_economy, death_economy
FROM agg_player_bowling QUALIFY position <= 20
