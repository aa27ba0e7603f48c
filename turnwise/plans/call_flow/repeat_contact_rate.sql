-- Sessions followed by another of the same caller within 168 hours.
WITH starts AS (
    SELECT * FROM placed_interactions WHERE caller_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_code ORDER BY create_date, interaction_id) = 1
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM starts n WHERE n.caller_ref = s.caller_ref
            AND n.micros - s.micros BETWEEN 1 AND 604800000000
    ) AS came_back
    FROM starts s
)
SELECT date_trunc('week', record_date)::DATE AS week_start,
    coalesce(i.outcome, 'unlisted') AS outcome, count(*) AS sessions,
    count(*) FILTER (came_back) AS repeated_sessions, repeated_sessions / sessions AS repeat_rate
FROM judged LEFT JOIN newest_items i USING (session_code) GROUP BY 1, 2
