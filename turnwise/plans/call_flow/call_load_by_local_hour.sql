-- Sessions by local weekday and hour of their start.
WITH starts AS (
    SELECT is_agent,
        timezone('Canada/Eastern', try_cast(conversation_started_at AS TIMESTAMPTZ)) AS local_start
    FROM newest_items
    WHERE date IS NOT NULL AND regexp_full_match(conversation_started_at,
        '.{10}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
),
hours AS (
    SELECT date_trunc('hour', local_start) AS began, count(*) AS n, count(*) FILTER (is_agent) AS a
    FROM starts WHERE local_start IS NOT NULL GROUP BY ALL
)
SELECT isodow(began)::INT AS weekday, hour(began)::INT AS local_hour, sum(n)::BIGINT AS sessions,
    sum(a)::BIGINT AS agent_sessions, max(n) AS busiest_day_sessions
FROM hours GROUP BY ALL
