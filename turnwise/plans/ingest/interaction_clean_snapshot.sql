-- Every interaction with its text before and after cleaning.
SELECT interaction_id, session_code, create_date, text AS text_original, user_sent, channel_name,
    caller_ref, clean_text AS text
FROM interactions
