-- However the log was cut into nights, the copy holds every interaction once.
SELECT interaction_id, session_code, create_date, text AS text_original, user_sent, channel_name,
    caller_ref, clean_text AS text
FROM interactions
