-- The twenty commonest paths per outcome.
WITH paths AS (
    SELECT outcome, list_filter(route, lambda f, i: i = 1 OR f <> route[i - 1]) AS steps
    FROM newest_items
),
counts AS (
    SELECT outcome, coalesce(array_to_string(steps, ' > '), '') AS path, count(*) AS sessions
    FROM paths GROUP BY 1, 2
)
SELECT outcome,
    (row_number() OVER (PARTITION BY outcome ORDER BY sessions DESC, path))::INT AS path_rank,
    path, sessions, sessions / sum(sessions) OVER (PARTITION BY outcome) AS share
FROM counts QUALIFY path_rank <= 20
