-- Daily counts over each session's newest item.
SELECT date AS record_date, count(*) AS call_offered, count(*) FILTER (is_agent) AS agent_sessions,
    count(*) FILTER (is_contained) AS contained_sessions,
    count(*) FILTER (is_requested) AS caller_requested,
    count(*) FILTER (outcome = 'abandoned') AS abandoned_sessions,
    avg(duration_in_seconds) AS mean_seconds
FROM newest_items WHERE date >= DATE '2024-02-06' GROUP BY date
