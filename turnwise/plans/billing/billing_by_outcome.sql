-- The billing lines by the channel and outcome of their session's newest item.
SELECT channel_name, coalesce(i.outcome, 'unlisted') AS outcome,
    count(DISTINCT [l.session_code]) AS sessions, sum(seconds)::BIGINT AS billed_seconds,
    coalesce(sum(mean_tokens), 0)::BIGINT AS billed_tokens, sum(requests)::BIGINT AS user_requests
FROM billing_lines l LEFT JOIN newest_items i USING (session_code) GROUP BY 1, 2
