-- Each delivered answer once.
SELECT DISTINCT message_id, session_code, delivered_at, answer_name
FROM delivered_answers WHERE message_id IS NOT NULL
