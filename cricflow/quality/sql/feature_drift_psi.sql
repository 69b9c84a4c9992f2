-- uses: match_features, silver_matches
WITH dated AS (
    SELECT max(match_date) OVER () - match_date < 365 AS is_recent,
           current_score::DOUBLE AS current_score, current_wickets::DOUBLE AS current_wickets,
           current_run_rate, momentum_score::DOUBLE AS momentum_score, target::DOUBLE AS target
    FROM match_features JOIN silver_matches USING (match_id)
    WHERE match_date IS NOT NULL
), samples AS (
    UNPIVOT dated ON COLUMNS(* EXCLUDE (is_recent)) INTO NAME feature VALUE x
), baseline AS (
    SELECT DISTINCT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS up_to,
           count(*) OVER (PARTITION BY feature) AS size
    FROM samples WHERE NOT is_recent
), edges AS (
    SELECT feature, list(edge) AS edges
    FROM (SELECT feature, min(x) AS edge FROM baseline, range(1, 10) AS tenths(k)
          WHERE 10 * up_to >= k * size GROUP BY feature, k)
    GROUP BY feature
), bins AS (
    SELECT feature, len([edge FOR edge IN edges IF edge < x]) AS bin,
           count(*) FILTER (is_recent) AS recent, count(*) FILTER (NOT is_recent) AS earlier
    FROM samples JOIN edges USING (feature) GROUP BY ALL
), shares AS (
    SELECT *, greatest(recent / sum(recent) OVER (PARTITION BY feature), 1e-4) AS p,
           greatest(earlier / sum(earlier) OVER (PARTITION BY feature), 1e-4) AS q
    FROM bins
)
SELECT feature, sum(earlier)::BIGINT AS baseline_rows, sum(recent)::BIGINT AS recent_rows,
       sum((p - q) * ln(p / q)) AS psi, psi > 0.2 AS retrain
FROM shares GROUP BY feature
