-- The values of the stored documents, at the paths that the first run has and with its types.
WITH RECURSIVE walk(fetch_id, run_at, path, node, is_field) AS (
    SELECT fetch_id, run_at, NULL::VARCHAR, object_text::JSON, false FROM dated_fetches
    UNION ALL
    SELECT fetch_id, run_at,
        if(json_type(node) = 'OBJECT', concat_ws('.', walk.path, e.key), walk.path),
        e.value, json_type(node) = 'OBJECT'
    FROM walk, json_each(node) e WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
nodes AS (
    SELECT *, CASE
        WHEN json_type(node) = 'NULL' THEN NULL
        WHEN json_type(node) NOT LIKE '%BIGINT' THEN replace(lower(json_type(node)), 'varchar', 'string')
        WHEN try_cast(node::VARCHAR AS BIGINT) IS NULL THEN 'double' ELSE 'long' END AS kind
    FROM walk
),
first_types AS (
    SELECT path, count(DISTINCT replace(kind, 'long', 'double')) FILTER (is_field) > 1 AS mixed,
        if(mixed, 'string', coalesce(min(kind) FILTER (kind <> 'array'), 'string')) AS field_type
    FROM nodes WHERE run_at = (SELECT min(run_at) FROM dated_fetches) GROUP BY path
),
scalars AS (
    SELECT t.* FROM first_types t
    ANTI JOIN first_types m ON m.mixed AND starts_with(t.path, m.path || '.')
    WHERE t.field_type <> 'object'
)
SELECT date, path AS field_path, field_type, count(*) AS value_count
FROM nodes JOIN stored_fetches USING (fetch_id) JOIN scalars USING (path)
WHERE kind IS NOT NULL AND field_type IN (kind, 'string', replace(kind, 'long', 'double'))
GROUP BY ALL
