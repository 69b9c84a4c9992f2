-- uses: dim_teams, batting_milestones
WITH texts AS MATERIALIZED (
    SELECT question_id, lower(coalesce(question, '')) AS text FROM questions
), needles AS MATERIALIZED (
    SELECT 'team' AS entity_type, team_name AS entity_name, lower(team_name) AS needle
    FROM dim_teams
    UNION ALL
    SELECT 'player', player_name, lower(piece)
    FROM (SELECT player_name,
                 unnest(regexp_split_to_array(player_name, '[\t-\r\x85\pZ]+')) AS piece
          FROM batting_milestones)
    WHERE length(piece) > 2
)
SELECT DISTINCT question_id, entity_type, entity_name
FROM texts JOIN needles ON contains(text, needle)
