-- The runs in which a session's item differs from its item in the last run that listed it.
WITH listed AS (
    SELECT *, (conversation_started_at, duration_in_seconds, satisfaction, tag_names) AS state
    FROM items WHERE session_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, session_code ORDER BY item_id DESC) = 1
),
changed AS (
    SELECT * FROM listed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY session_code ORDER BY run_at)
)
SELECT session_code, (row_number() OVER history)::INT AS version, run_at AS valid_from,
    lead(run_at) OVER history AS valid_until, conversation_started_at, duration_in_seconds,
    satisfaction, tag_names
FROM changed WINDOW history AS (PARTITION BY session_code ORDER BY run_at)
