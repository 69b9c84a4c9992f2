-- uses: match_features, player_features, score_features
SELECT 'match_features' AS feature_set, count(*) AS row_count,
       count(DISTINCT match_id) AS entity_count,
       coalesce(sum(match_winner), 0)::BIGINT AS control_total
FROM match_features
UNION ALL
SELECT 'player_features', count(*), count(DISTINCT team), coalesce(sum(total_runs), 0)::BIGINT
FROM player_features
UNION ALL
SELECT 'score_features', count(*), count(DISTINCT match_id), coalesce(sum(final_score), 0)::BIGINT
FROM score_features
