-- Cleaned user texts that occur more than once in a session on one date.
SELECT record_date, session_code, clean_text AS text, count(*) AS text_request,
    min(create_date) AS first_at, max(create_date) AS last_at
FROM placed_interactions WHERE user_sent = 1 AND clean_text IS NOT NULL
GROUP BY record_date, session_code, clean_text HAVING count(*) > 1
