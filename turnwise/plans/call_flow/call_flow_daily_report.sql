-- The daily call-flow figures in date order.
WITH calls AS (
    SELECT date, session_code, bool_or(is_agent) AS agent, bool_or(is_contained) AS contained,
        bool_or(is_requested) AS requested,
        len(list_distinct(flatten(list(design_tags)))) AS reasons,
        round(max(duration_in_seconds) * 5 / 3) AS hundredths
    FROM stored_items WHERE date >= DATE '2024-02-06' GROUP BY date, session_code
),
days AS (
    SELECT date AS record_date, count(session_code) AS call_offered,
        if(bool_or(agent OR contained), count(*) FILTER (agent), NULL) AS ivr_agent_offered,
        if(bool_or(agent OR contained), count(*) FILTER (contained), NULL) AS ivr_call_contained,
        round(sum(hundredths) / nullif(call_offered, 0)) / 100 AS aht,
        count(*) FILTER (requested) AS caller_requested, sum(reasons)::BIGINT AS by_design
    FROM calls GROUP BY date
)
SELECT record_date, call_offered,
    call_offered - ivr_agent_offered - ivr_call_contained AS ivr_call_abandoned,
    round(ivr_call_abandoned / nullif(call_offered, 0) * 100, 2) || '%' AS abandoned_pct,
    ivr_agent_offered, ivr_call_contained,
    round(ivr_call_contained / nullif(call_offered, 0) * 100, 2) || '%' AS contained_pct,
    aht, caller_requested, by_design
FROM days ORDER BY record_date
