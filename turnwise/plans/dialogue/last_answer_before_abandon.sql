-- Abandoned sessions by the last answer that they got.
WITH endings AS (
    SELECT original_session_code, arg_max(answers[-1], place) AS answer_name
    FROM newest_messages WHERE len(answers) > 0 GROUP BY original_session_code
)
SELECT answer_name, count(*) AS sessions,
    count(*) FILTER (outcome = 'abandoned') AS abandoned_sessions,
    abandoned_sessions / sessions AS abandon_rate
FROM newest_dialogues LEFT JOIN endings USING (original_session_code)
JOIN newest_items ON original_session_code = session_code
GROUP BY answer_name
