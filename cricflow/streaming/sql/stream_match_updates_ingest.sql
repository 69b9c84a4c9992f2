WITH messages AS MATERIALIZED (
    SELECT DISTINCT message_id, topic,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS j
    FROM feed_messages WHERE topic IN ('match_state', 'player_updates', 'venue_conditions')
), parsed AS (
    SELECT message_id, topic, j IS NULL AS is_malformed,
           if(json_type(j->'timestamp') = 'VARCHAR', j->>'timestamp', NULL) AS clock,
           if(json_type(j->'match_id') LIKE '%BIGINT',
              try_cast(j->>'match_id' AS BIGINT), NULL) AS match_id,
           if(topic = 'match_state' AND json_type(j->'state') = 'VARCHAR',
              j->>'state', NULL) AS state,
           if(topic = 'player_updates' AND json_type(j->'player') = 'VARCHAR',
              j->>'player', NULL) AS player,
           if(topic = 'player_updates' AND json_type(j->'fit') = 'BOOLEAN',
              try_cast(j->>'fit' AS BOOLEAN), NULL) AS fit,
           if(topic = 'venue_conditions' AND json_type(j->'venue') = 'VARCHAR',
              j->>'venue', NULL) AS venue,
           if(topic = 'venue_conditions' AND json_type(j->'pitch') = 'VARCHAR',
              j->>'pitch', NULL) AS pitch,
           if(topic = 'venue_conditions'
              AND json_type(j->'temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(j->>'temperature' AS DOUBLE), NULL) AS degrees
    FROM messages
)
SELECT message_id, topic,
       if(match_id IS NULL OR topic = 'player_updates' AND player IS NULL, 'failed', 'pending')
           AS status,
       CASE WHEN is_malformed THEN 'malformed' WHEN status = 'failed' THEN 'missing_field'
       END AS reason,
       CASE WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(clock || '+00' AS TIMESTAMPTZ) END AS event_ts,
       match_id, state, player, fit, venue, pitch,
       if(isfinite(degrees), degrees, NULL) AS temperature
FROM parsed
