-- Sessions by the month and channel of their first row, with all subtotals.
WITH opened AS (
    SELECT session_code, strftime(min(record_date), '%Y-%m') AS month,
        first(channel_name ORDER BY create_date, interaction_id) AS channel_name,
        max(whole_second) - min(whole_second) AS seconds,
        count(*) FILTER (user_sent = 1) AS requests
    FROM placed_interactions GROUP BY session_code
),
spent AS (SELECT session_code, sum(used_tokens) AS tokens FROM model_calls GROUP BY session_code)
SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month, channel_name) + 1] AS level,
    month, channel_name, count(*) AS sessions, sum(seconds)::BIGINT AS total_seconds,
    sum(requests)::BIGINT AS user_requests, coalesce(sum(tokens), 0)::BIGINT AS used_tokens
FROM opened LEFT JOIN spent USING (session_code)
GROUP BY CUBE (month, channel_name) HAVING count(*) > 0
