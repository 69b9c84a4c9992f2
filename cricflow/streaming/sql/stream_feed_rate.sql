SELECT topic, date_trunc('minute', received_at) AS window_start,
       count(DISTINCT message_id) AS message_count,
       count(DISTINCT message_id) / 60 AS messages_per_second, max(received_at) AS last_received_at
FROM feed_messages GROUP BY ALL
