-- Each session's billed seconds, and the sum of its gaps of at most 30 minutes.
WITH gaps AS (
    SELECT *,
        whole_second - lag(whole_second) OVER (PARTITION BY session_code ORDER BY micros) AS gap
    FROM placed_interactions
)
SELECT session_code,
    (max(whole_second) - min(whole_second)) * count(DISTINCT record_date) AS billed_seconds,
    coalesce(sum(gap) FILTER (gap <= 1800), 0)::BIGINT AS active_seconds,
    count(*) FILTER (gap > 1800) AS long_pauses
FROM gaps GROUP BY session_code
