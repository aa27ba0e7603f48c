-- The main figures of both daily reports.
WITH calls AS (
    SELECT date, session_code, bool_or(is_agent) AS agent, bool_or(is_contained) AS contained,
        round(max(duration_in_seconds) * 5 / 3) AS hundredths
    FROM stored_items WHERE date >= DATE '2024-02-06' GROUP BY ALL
),
call_days AS (
    SELECT date AS record_date, count(session_code) AS call_offered,
        if(bool_or(agent OR contained), count(*) FILTER (agent), NULL) AS ivr_agent_offered,
        if(bool_or(agent OR contained), count(*) FILTER (contained), NULL) AS ivr_call_contained,
        round(sum(hundredths) / nullif(call_offered, 0)) / 100 AS aht
    FROM calls GROUP BY date
)
SELECT * EXCLUDE (duration_average, text_request_average)
FROM billing_days FULL JOIN call_days USING (record_date)
