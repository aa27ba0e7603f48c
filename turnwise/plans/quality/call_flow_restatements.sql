-- Each run's counts for a date against the run before.
WITH counts AS (
    SELECT run_at, date AS record_date, count(DISTINCT session_code) AS call_offered,
        count(DISTINCT session_code) FILTER (is_agent) AS agent_sessions,
        count(DISTINCT session_code) FILTER (is_contained) AS contained_sessions
    FROM items WHERE session_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT *, lag(run_at) OVER history AS previous_run_at,
    call_offered - lag(call_offered) OVER history AS offered_change,
    agent_sessions - lag(agent_sessions) OVER history AS agent_change,
    contained_sessions - lag(contained_sessions) OVER history AS contained_change
FROM counts WINDOW history AS (PARTITION BY record_date ORDER BY run_at)
