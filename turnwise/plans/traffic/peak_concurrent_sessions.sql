-- The count can only peak at midnight or when a session starts, so count at those instants.
WITH spans AS (
    SELECT min(create_date) AS opened, max(create_date) AS closed, min(record_date) AS record_date
    FROM placed_interactions GROUP BY session_code
),
instants AS (
    SELECT record_date, opened AS instant FROM spans
    UNION SELECT record_date, timezone('UTC', record_date::TIMESTAMP) FROM placed_interactions
),
levels AS (
    SELECT i.record_date, instant, count(*) AS peak_sessions
    FROM instants i JOIN spans ON instant BETWEEN opened AND closed GROUP BY ALL
)
SELECT record_date, peak_sessions, instant AS peak_at,
    (SELECT count(*) FROM spans s WHERE s.record_date = l.record_date) AS sessions_started
FROM levels l
QUALIFY row_number() OVER (PARTITION BY record_date ORDER BY peak_sessions DESC, instant) = 1
