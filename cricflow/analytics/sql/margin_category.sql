-- uses: silver_matches
SELECT match_id, winner, result_type, result_margin,
       CASE WHEN result_type NOT IN ('runs', 'wickets') THEN 'none'
            WHEN result_margin < if(result_type = 'runs', 10, 3) THEN 'narrow'
            WHEN result_margin < if(result_type = 'runs', 30, 7) THEN 'clear'
            ELSE 'wide' END AS category
FROM silver_matches
