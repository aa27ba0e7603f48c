-- Stretches of three or more bot messages with the same answer.
WITH turns AS (
    SELECT original_session_code, place, answers[1] AS answer_name,
        row_number() OVER (PARTITION BY original_session_code ORDER BY place)
            - row_number() OVER (PARTITION BY original_session_code, answers[1] ORDER BY place)
            AS stretch
    FROM newest_messages WHERE kind = 'text'
)
SELECT original_session_code, min(place) AS first_position, max(place) AS last_position,
    answer_name, count(*)::INT AS repeats
FROM turns WHERE answer_name IS NOT NULL
GROUP BY original_session_code, answer_name, stretch HAVING count(*) >= 3
