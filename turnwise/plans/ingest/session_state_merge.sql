-- The summary of each session over the whole log.
SELECT session_code, min(create_date) AS start_date, max(create_date) AS end_date,
    count(*) AS interactions, count(*) FILTER (user_sent = 1) AS user_requests,
    max(interaction_id) AS last_interaction_id
FROM user_interaction WHERE session_code IS NOT NULL GROUP BY session_code
