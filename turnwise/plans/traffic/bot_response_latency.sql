-- The time from each user message to a directly following bot message.
WITH turns AS (
    SELECT *, CASE WHEN lead(user_sent) OVER talk = 0
        THEN (lead(micros) OVER talk - micros) / 1000000 END AS latency
    FROM placed_interactions WHERE user_sent IN (0, 1)
    WINDOW talk AS (PARTITION BY session_code ORDER BY create_date, interaction_id)
)
SELECT record_date, channel_name, count(*) AS user_messages, count(latency) AS answered,
    avg(latency) AS mean_seconds,
    list(latency ORDER BY latency NULLS LAST)[(answered + 1) // 2] AS p50_seconds,
    list(latency ORDER BY latency NULLS LAST)[(95 * answered + 99) // 100] AS p95_seconds
FROM turns WHERE user_sent = 1 GROUP BY record_date, channel_name
