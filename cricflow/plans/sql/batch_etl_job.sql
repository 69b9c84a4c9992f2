-- uses: silver_matches, silver_deliveries, silver_innings, dim_teams, dim_players, dim_venues
-- uses: dim_dates, agg_player_batting, agg_player_bowling, agg_team_performance
WITH totals(table_name, row_count, control_total) AS (
    SELECT 'silver_matches', count(*), coalesce(sum(overs), 0) FROM silver_matches
    UNION ALL
    SELECT 'silver_deliveries', count(*), coalesce(sum(runs_total), 0) FROM silver_deliveries
    UNION ALL
    SELECT 'silver_innings', count(*), coalesce(sum(total_runs), 0) FROM silver_innings
    UNION ALL
    SELECT 'dim_teams', count(*), coalesce(sum(matches_played), 0) FROM dim_teams
    UNION ALL
    SELECT 'dim_players', count(*), NULL FROM dim_players
    UNION ALL
    SELECT 'dim_venues', count(*), coalesce(sum(matches_played), 0) FROM dim_venues
    UNION ALL
    SELECT 'dim_dates', count(*), NULL FROM dim_dates
    UNION ALL
    SELECT 'agg_player_batting', count(*), coalesce(sum(total_runs), 0) FROM agg_player_batting
    UNION ALL
    SELECT 'agg_player_bowling', count(*), coalesce(sum(wickets_taken), 0) FROM agg_player_bowling
    UNION ALL
    SELECT 'agg_team_performance', count(*), coalesce(sum(matches_won), 0) FROM agg_team_performance
)
SELECT table_name, row_count, control_total::BIGINT AS control_total FROM totals
