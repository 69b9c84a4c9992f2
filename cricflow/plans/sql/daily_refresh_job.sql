-- uses: batch_etl_job, feature_store_job, dq_report
SELECT 1 AS position, 'load' AS stage, 'ok' AS status, sum(row_count)::BIGINT AS amount
FROM batch_etl_job
UNION ALL
SELECT 2, 'features', 'ok', sum(row_count)::BIGINT
FROM feature_store_job WHERE feature_set <> 'score_features'
UNION ALL
SELECT 3, 'quality_gate', if(bool_or(status = 'FAIL'), 'failed', 'ok'),
       count(*) FILTER (status = 'PASS')
FROM dq_report
