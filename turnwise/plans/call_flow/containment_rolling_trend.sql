-- Containment over the last seven calendar days and the seven before.
WITH days AS (
    SELECT channel_name, date, count(*) AS sessions, count(*) FILTER (is_contained) AS contained
    FROM newest_items WHERE date IS NOT NULL GROUP BY ALL
)
SELECT d.channel_name, d.date AS record_date, d.sessions, d.contained,
    (sum(e.sessions) FILTER (d.date - e.date < 7))::BIGINT AS sessions_7d,
    sum(e.contained) FILTER (d.date - e.date < 7) / sessions_7d AS rate_7d,
    sum(e.contained) FILTER (d.date - e.date >= 7) / sum(e.sessions) FILTER (d.date - e.date >= 7)
        AS previous_rate_7d
FROM days d JOIN days e
    ON d.channel_name IS NOT DISTINCT FROM e.channel_name AND d.date - e.date BETWEEN 0 AND 13
GROUP BY d.channel_name, d.date, d.sessions, d.contained
