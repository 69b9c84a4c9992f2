SELECT question_id,
       regexp_matches(text, 'top|best|highest|most') AND regexp_matches(text, 'bat|run|score')
           AS wants_top_batters,
       regexp_matches(text, 'top|best|highest|most') AND regexp_matches(text, 'bowl|wicket')
           AS wants_top_bowlers,
       regexp_matches(text, 'venue|stadium|ground|pitch') AS wants_venues,
       regexp_matches(text, 'live|current|now|today') AS wants_live
FROM (SELECT question_id, lower(coalesce(question, '')) AS text FROM questions)
