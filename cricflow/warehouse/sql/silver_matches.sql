SELECT * REPLACE (
    CASE WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\d') AND match_date >= '0001'
         THEN try_cast(match_date AS DATE) END AS match_date,
    coalesce(event_name, 'Unknown Event') AS event_name,
    coalesce(event_match_number, 0) AS event_match_number,
    coalesce(match_type_number, 0) AS match_type_number,
    coalesce(city, 'Unknown') AS city,
    CASE WHEN overs > 0 THEN overs ELSE 20 END AS overs,
    regexp_replace(toss_winner, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS toss_winner,
    regexp_replace(coalesce(winner, 'No Result'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        AS winner,
    coalesce(result_type, 'no result') AS result_type,
    CASE WHEN NOT isnan(result_margin) THEN result_margin ELSE 0 END AS result_margin,
    coalesce(result_method, '') AS result_method)
FROM matches
WHERE gender = 'male' AND match_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY match_id)
