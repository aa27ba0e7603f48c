-- The first copy of each message, and every row that lacks a session or a time.
SELECT min(interaction_id) AS interaction_id, session_code, create_date, user_sent, text,
    count(*) AS copies
FROM placed_interactions GROUP BY ALL
UNION ALL
SELECT interaction_id, session_code, create_date, user_sent, text, 1
FROM user_interaction WHERE session_code IS NULL OR create_date IS NULL
