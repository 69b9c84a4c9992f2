-- uses: parsed_ball_messages
WITH reports AS MATERIALIZED (
    SELECT message_id, payload AS j FROM feed_messages
    WHERE topic = 'venue_conditions' AND json_valid(payload)
), pitches AS (
    SELECT try_cast(j->>'match_id' AS BIGINT) AS match_id,
           first(j->>'pitch' ORDER BY message_id) AS pitch
    FROM reports
    WHERE json_type(j->'match_id') LIKE '%BIGINT' AND json_type(j->'pitch') = 'VARCHAR'
    GROUP BY ALL
), balls AS (
    SELECT * FROM parsed_ball_messages
    WHERE match_id IS NOT NULL AND innings_number IN (1, 2) AND over_number IS NOT NULL
      AND ball_in_over IS NOT NULL
    QUALIFY message_id = min(message_id) OVER (
        PARTITION BY match_id, innings_number, over_number, ball_in_over)
), totals AS (
    SELECT match_id, innings_number, coalesce(sum(runs_total), 0) AS runs,
           count(*) FILTER (is_wicket) AS fallen,
           count(*) FILTER (coalesce(extras_type, '') NOT IN ('wide', 'noball')) AS legal
    FROM balls GROUP BY ALL
)
SELECT coalesce(pitch, 'unknown') AS pitch, innings_number, count(*) AS innings_count,
       avg(runs) AS mean_score, avg(fallen) AS mean_wickets,
       coalesce(6 * sum(runs) / nullif(sum(legal), 0), 0) AS run_rate
FROM totals LEFT JOIN pitches USING (match_id) GROUP BY ALL
