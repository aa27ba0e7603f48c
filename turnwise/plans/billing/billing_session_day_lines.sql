-- One billing line per session and date.
SELECT record_date, session_code, minute_hundredths / 100 AS duration_minutes,
    mean_tokens AS token_usage, requests AS text_request, billed_days
FROM billing_lines
