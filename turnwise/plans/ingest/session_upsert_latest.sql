-- Each session's newest item and the runs that first and last listed it.
SELECT session_code, item_id, conversation_started_at, duration_in_seconds, satisfaction, tag_names,
    first_run_at, run_at AS last_run_at
FROM newest_items
JOIN (SELECT session_code, min(run_at) AS first_run_at FROM items GROUP BY ALL) USING (session_code)
