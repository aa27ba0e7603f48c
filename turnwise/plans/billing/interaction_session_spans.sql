-- Every interaction with the span of its session.
SELECT interaction_id, i.session_code, create_date, start_date, end_date,
    seconds AS duration_in_seconds, minute_hundredths / 100 AS duration_minutes
FROM user_interaction i JOIN session_spans s ON i.session_code IS NOT DISTINCT FROM s.session_code
