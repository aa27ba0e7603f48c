-- Every interaction once, cleaned and dated.
SELECT interaction_id, session_code, create_date, user_sent, text AS text_original,
    clean_text AS text, record_date
FROM interactions
