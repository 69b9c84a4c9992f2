-- uses: agg_team_performance
SELECT row_number() OVER (ORDER BY win_pct DESC, team_name) AS position,
       team_name, matches_played, matches_won, matches_lost, win_pct, toss_win_pct
FROM agg_team_performance
