-- Sessions split at pauses of more than 30 minutes.
WITH pauses AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY session_code ORDER BY micros) AS pause
    FROM placed_interactions
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY session_code ORDER BY micros)
            AS visit
    FROM pauses
)
SELECT session_code, min(create_date) AS visit_start, max(create_date) AS visit_end,
    count(*) AS interactions, count(*) FILTER (user_sent = 1) AS user_requests
FROM numbered GROUP BY session_code, visit
