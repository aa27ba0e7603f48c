-- Each date's three billing lines with the most seconds.
SELECT record_date,
    (row_number() OVER (same_day ORDER BY seconds DESC, session_code NULLS FIRST))::INT
        AS session_rank,
    session_code, seconds AS billed_seconds,
    seconds / nullif(sum(seconds) OVER same_day, 0) AS share
FROM billing_lines WINDOW same_day AS (PARTITION BY record_date) QUALIFY session_rank <= 3
