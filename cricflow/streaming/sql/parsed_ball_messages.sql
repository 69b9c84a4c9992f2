-- Each distinct ball message with the fields of its payload that have the expected JSON type.
WITH messages AS MATERIALIZED (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS j
    FROM feed_messages WHERE topic = 'ball_events'
)
SELECT message_id, j IS NOT NULL AS is_well_formed,
       if(json_type(j->'timestamp') = 'VARCHAR', j->>'timestamp', NULL) AS clock,
       if(json_type(j->'match_id') LIKE '%BIGINT',
          try_cast(j->>'match_id' AS BIGINT), NULL) AS match_id,
       if(json_type(j->'innings_number') LIKE '%BIGINT',
          try_cast(j->>'innings_number' AS INT), NULL) AS innings_number,
       if(json_type(j->'over_number') LIKE '%BIGINT',
          try_cast(j->>'over_number' AS INT), NULL) AS over_number,
       if(json_type(j->'ball_in_over') LIKE '%BIGINT',
          try_cast(j->>'ball_in_over' AS INT), NULL) AS ball_in_over,
       if(json_type(j->'batting_team') = 'VARCHAR', j->>'batting_team', NULL) AS batting_team,
       if(json_type(j->'bowling_team') = 'VARCHAR', j->>'bowling_team', NULL) AS bowling_team,
       if(json_type(j->'batter') = 'VARCHAR', j->>'batter', NULL) AS batter,
       if(json_type(j->'bowler') = 'VARCHAR', j->>'bowler', NULL) AS bowler,
       if(json_type(j->'runs_batter') LIKE '%BIGINT',
          try_cast(j->>'runs_batter' AS INT), NULL) AS runs_batter,
       if(json_type(j->'runs_extras') LIKE '%BIGINT',
          try_cast(j->>'runs_extras' AS INT), NULL) AS runs_extras,
       if(json_type(j->'runs_total') LIKE '%BIGINT',
          try_cast(j->>'runs_total' AS INT), NULL) AS runs_total,
       if(json_type(j->'extras_type') = 'VARCHAR', j->>'extras_type', NULL) AS extras_type,
       if(json_type(j->'is_wicket') = 'BOOLEAN',
          try_cast(j->>'is_wicket' AS BOOLEAN), NULL) AS is_wicket,
       if(json_type(j->'wicket_kind') = 'VARCHAR', j->>'wicket_kind', NULL) AS wicket_kind,
       if(json_type(j->'score') LIKE '%BIGINT', try_cast(j->>'score' AS INT), NULL) AS score,
       if(json_type(j->'wickets') LIKE '%BIGINT', try_cast(j->>'wickets' AS INT), NULL) AS wickets,
       if(json_type(j->'target') LIKE '%BIGINT', try_cast(j->>'target' AS INT), NULL) AS target,
       if(json_type(j->'run_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(j->>'run_rate' AS DOUBLE), NULL) AS run_rate,
       if(json_type(j->'match_complete') = 'BOOLEAN',
          try_cast(j->>'match_complete' AS BOOLEAN), NULL) AS match_complete
FROM messages
