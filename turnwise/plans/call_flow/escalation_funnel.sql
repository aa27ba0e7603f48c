-- Requests for an agent, the connections after them and the resolutions after those.
WITH requests AS (
    SELECT session_code, min(create_date) AS asked_at, min(record_date) AS record_date
    FROM named_tag_uses
    WHERE tag_name = '#connect_to_agent_requested'
        AND session_code IS NOT NULL AND create_date IS NOT NULL
    GROUP BY session_code
),
connections AS (
    SELECT *, (
        SELECT min(create_date) FROM named_tag_uses u WHERE u.session_code = r.session_code
            AND tag_name = '#connect_to_agent' AND create_date >= asked_at
    ) AS connected_at
    FROM requests r
),
resolutions AS (
    SELECT *, EXISTS (
        SELECT 1 FROM named_tag_uses u WHERE u.session_code = c.session_code
            AND tag_name = '#issue_resolved' AND create_date >= connected_at
    ) AS is_resolved
    FROM connections c
)
SELECT record_date, count(*) AS requested, count(connected_at) AS connected,
    count(*) FILTER (is_resolved) AS resolved,
    avg(epoch_us(connected_at) - epoch_us(asked_at)) / 1000000 AS mean_wait_seconds
FROM resolutions GROUP BY record_date
