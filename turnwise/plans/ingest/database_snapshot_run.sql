-- What the copy of each database table holds.
WITH copies(table_name, column_count) AS (
    VALUES ('user_interaction', 8), ('genai_requests_usage', 5), ('tag_catalog', 5), ('tag_use', 5)
),
copied AS (
    SELECT 'user_interaction' AS table_name, interaction_id AS id, create_date FROM user_interaction
    UNION ALL SELECT 'genai_requests_usage', request_id, create_date FROM genai_requests_usage
    UNION ALL SELECT 'tag_catalog', tag_id, create_date FROM tag_catalog
    UNION ALL SELECT 'tag_use', tag_use_id, create_date FROM tag_use
)
SELECT table_name, count(id) AS row_count, column_count, min(id) AS min_id, max(id) AS max_id,
    count(id) - count(create_date) AS undated_rows
FROM copies LEFT JOIN copied USING (table_name) GROUP BY table_name, column_count
