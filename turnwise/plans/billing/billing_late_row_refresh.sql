-- The billing figures over all interactions beside those over the punctual ones.
WITH punctual AS (
    SELECT * FROM interactions WHERE create_date IS NOT NULL
    QUALIFY max(micros) OVER (ORDER BY interaction_id) - micros <= 3600000000
),
spans AS (
    SELECT session_code, ((max(whole_second) - min(whole_second)) * 10 + 3) // 6 AS hundredths
    FROM punctual GROUP BY session_code
),
first_report AS (
    SELECT record_date, sum(hundredths) / 100 AS old_total_duration_minutes,
        sum(mean_tokens) AS old_token_usage, count(d.session_code) AS old_conversation_count,
        nullif(sum(requests), 0)::BIGINT AS old_text_request
    FROM (
        SELECT record_date, session_code, count(*) FILTER (user_sent = 1) AS requests
        FROM punctual GROUP BY ALL
    ) d
    JOIN spans s ON d.session_code IS NOT DISTINCT FROM s.session_code
    LEFT JOIN session_tokens t ON d.session_code = t.session_code
    GROUP BY record_date
)
SELECT * EXCLUDE (duration_average, text_request_average),
    total_duration_minutes IS DISTINCT FROM old_total_duration_minutes
        OR token_usage IS DISTINCT FROM old_token_usage
        OR conversation_count IS DISTINCT FROM old_conversation_count
        OR text_request IS DISTINCT FROM old_text_request AS changed
FROM billing_days LEFT JOIN first_report USING (record_date)
