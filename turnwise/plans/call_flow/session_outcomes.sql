-- One row per session with its outcome.
SELECT session_code, date AS record_date, channel_name, outcome, is_requested AS caller_requested,
    len(design_tags)::INT AS by_design, round(duration_in_seconds * 5 / 3) / 100 AS duration_minutes
FROM newest_items
