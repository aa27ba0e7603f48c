-- Differences between consecutive runs within the dates that both cover.
WITH kept AS (
    SELECT * FROM items WHERE session_code IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, session_code ORDER BY item_id DESC) = 1
),
pairs AS (
    SELECT run_at AS later, lag(run_at) OVER runs AS earlier,
        greatest(min(date), lag(min(date)) OVER runs) AS lowest,
        least(max(date), lag(max(date)) OVER runs) AS highest
    FROM kept GROUP BY run_at WINDOW runs AS (ORDER BY run_at) QUALIFY earlier IS NOT NULL
),
olds AS (SELECT * FROM kept JOIN pairs ON run_at = earlier AND date BETWEEN lowest AND highest),
news AS (SELECT * FROM kept JOIN pairs ON run_at = later AND date BETWEEN lowest AND highest),
compared AS (
    SELECT later AS run_at, session_code,
        CASE WHEN o.item_id IS NULL THEN 'added' WHEN n.item_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        o.duration_in_seconds AS old_seconds, n.duration_in_seconds AS new_seconds,
        coalesce(o.tag_names, []) AS old_tags, coalesce(n.tag_names, []) AS new_tags
    FROM olds o FULL JOIN news n USING (later, session_code)
    WHERE o.tag_names IS DISTINCT FROM n.tag_names OR o.satisfaction IS DISTINCT FROM n.satisfaction
        OR o.duration_in_seconds IS DISTINCT FROM n.duration_in_seconds
)
SELECT * EXCLUDE (old_tags, new_tags),
    [t FOR t IN new_tags IF NOT list_contains(old_tags, t)] AS tags_added,
    [t FOR t IN old_tags IF NOT list_contains(new_tags, t)] AS tags_removed
FROM compared
