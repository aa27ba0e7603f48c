-- The fields of each run's documents, by walking every document.
WITH RECURSIVE walk(run_at, path, node, is_field) AS (
    SELECT run_at, NULL::VARCHAR, object_text::JSON, false
    FROM fetches WHERE object_text IS NOT NULL
    UNION
    SELECT run_at, if(json_type(node) = 'OBJECT', concat_ws('.', walk.path, e.key), walk.path),
        e.value, json_type(node) = 'OBJECT'
    FROM walk, json_each(node) e WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
kinds AS (
    SELECT run_at, path, json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        if(is_number, 'number', replace(lower(json_type(node)), 'varchar', 'string')) AS kind,
        json_type(node) <> 'DOUBLE' AND try_cast(node::VARCHAR AS BIGINT) IS NOT NULL AS is_long
    FROM walk WHERE is_field AND json_type(node) <> 'NULL'
),
fields AS (
    SELECT run_at, path, count(DISTINCT kind) > 1 AS mixed,
        CASE WHEN mixed THEN 'string' WHEN min(kind) <> 'number' THEN min(kind)
            WHEN bool_and(is_long) THEN 'long' ELSE 'double' END AS field_type
    FROM kinds GROUP BY run_at, path
)
SELECT run_at, path AS field_path, field_type, min(run_at) OVER (PARTITION BY path) AS first_run_at
FROM fields f
ANTI JOIN fields m ON m.mixed AND m.run_at = f.run_at AND starts_with(f.path, m.path || '.')
