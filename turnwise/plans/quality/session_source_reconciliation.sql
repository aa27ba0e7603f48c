-- Each session's duration in the API and in the database.
WITH logged AS (
    SELECT session_code, max(whole_second) - min(whole_second) AS database_seconds, count(*) AS n
    FROM interactions WHERE session_code IS NOT NULL GROUP BY session_code
)
SELECT session_code, duration_in_seconds AS api_seconds, database_seconds,
    coalesce(n, 0) AS interactions,
    CASE WHEN n IS NULL THEN 'api_only' WHEN item_id IS NULL THEN 'database_only'
        WHEN api_seconds IS NULL OR database_seconds IS NULL THEN 'no_duration'
        WHEN abs(api_seconds - database_seconds) <= 30 THEN 'agree' ELSE 'differ' END AS status
FROM newest_items FULL JOIN logged USING (session_code)
