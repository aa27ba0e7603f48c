-- The call with which a session's running tokens for a date reach 2000.
SELECT session_code, record_date, request_id, create_date AS crossed_at,
    (sum(used_tokens) OVER (session_day ORDER BY create_date, request_id))::BIGINT
        AS tokens_at_crossing,
    (sum(used_tokens) OVER session_day)::BIGINT AS day_tokens
FROM model_calls WHERE session_code IS NOT NULL AND create_date IS NOT NULL AND used_tokens > 0
WINDOW session_day AS (PARTITION BY session_code, record_date)
QUALIFY tokens_at_crossing >= 2000 AND tokens_at_crossing - used_tokens < 2000
