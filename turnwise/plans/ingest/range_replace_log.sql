-- An item is inserted by its own run and removed by the next run that covers its date.
WITH removals AS (
    SELECT min(r.run_at) AS run_at, i.date
    FROM items i JOIN item_ranges r ON r.run_at > i.run_at AND i.date BETWEEN lowest AND highest
    GROUP BY i.item_id, i.date
),
changes AS (
    SELECT run_at, date, true AS inserted FROM items WHERE date IS NOT NULL
    UNION ALL SELECT run_at, date, false FROM removals
)
SELECT run_at, date, lowest::VARCHAR AS min_date, highest::VARCHAR AS max_date,
    count(*) FILTER (NOT inserted) AS rows_removed, count(*) FILTER (inserted) AS rows_inserted,
    CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_inserted = 0 THEN 'cleared'
        ELSE 'replaced' END AS action
FROM changes JOIN item_ranges USING (run_at) GROUP BY run_at, date, lowest, highest
