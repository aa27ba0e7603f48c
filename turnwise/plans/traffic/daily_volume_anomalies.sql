-- Each channel's sessions against the median of the same weekday in the four weeks before.
WITH volumes AS (
    SELECT channel_name, record_date, count(DISTINCT session_code) AS n
    FROM placed_interactions WHERE channel_name IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT channel_name, unnest((SELECT list(DISTINCT record_date) FROM volumes)) AS record_date
    FROM (SELECT DISTINCT channel_name FROM volumes)
),
compared AS (
    SELECT j.channel_name, j.record_date, max(coalesce(n, 0)) FILTER (back = 0) AS sessions,
        median(coalesce(n, 0)) FILTER (back > 0) AS baseline
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS back FROM judged) j
    LEFT JOIN volumes v ON v.channel_name = j.channel_name AND v.record_date = j.record_date - back
    WHERE j.record_date >= (SELECT min(record_date) + 28 FROM volumes)
    GROUP BY j.channel_name, j.record_date
)
SELECT *, CASE WHEN sessions >= 2 * baseline AND sessions - baseline >= 5 THEN 'surge'
    WHEN sessions <= baseline / 2 AND baseline - sessions >= 5 THEN 'drop'
    ELSE 'normal' END AS status
FROM compared
