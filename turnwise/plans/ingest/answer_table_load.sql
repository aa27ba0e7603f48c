-- The surviving page items, one row per answer name.
SELECT message_id, session_code, delivered_at, locale, answer_name, date FROM stored_answers
