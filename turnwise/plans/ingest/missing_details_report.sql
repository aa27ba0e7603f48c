-- Sessions whose list items and readable fetches do not match within a run.
WITH listed AS (SELECT run_at, session_code, count(*) AS n FROM items GROUP BY ALL),
fetched AS (
    SELECT run_at, original_session_code AS session_code, count(*) AS n, count(object_text) AS good
    FROM fetches GROUP BY ALL
)
SELECT run_at, session_code, coalesce(l.n, 0) AS listed_items, coalesce(f.n, 0) AS fetches,
    coalesce(good, 0) AS readable_fetches,
    CASE WHEN l.n IS NULL THEN 'unlisted' WHEN f.n IS NULL THEN 'missing'
        WHEN good = 0 THEN 'unreadable' ELSE 'count_mismatch' END AS problem
FROM listed l FULL JOIN fetched f USING (run_at, session_code)
WHERE session_code IS NOT NULL AND l.n IS DISTINCT FROM good
