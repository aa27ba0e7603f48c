-- Billed seconds and tokens beside those of the date itself.
WITH amounts AS (
    SELECT record_date, billed_days, seconds, day_seconds, mean_tokens
    FROM billing_lines WHERE session_code IS NOT NULL
    UNION ALL BY NAME
    SELECT record_date, used_tokens FROM model_calls
    WHERE session_code IS NOT NULL AND record_date IS NOT NULL
)
SELECT record_date, count(*) FILTER (billed_days > 1) AS multi_day_sessions,
    coalesce(sum(seconds), 0)::BIGINT AS billed_seconds,
    coalesce(sum(day_seconds), 0)::BIGINT AS same_day_seconds,
    coalesce(sum(mean_tokens), 0)::BIGINT AS billed_tokens,
    coalesce(sum(used_tokens), 0)::BIGINT AS logged_tokens,
    billed_tokens - logged_tokens AS token_gap
FROM amounts GROUP BY record_date
