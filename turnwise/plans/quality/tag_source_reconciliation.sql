-- Listed sessions that have a tag in the API, in the database or in both.
WITH reported AS (
    SELECT session_code, unnest(tag_names) AS tag_name, true AS in_api FROM newest_items
),
logged AS (
    SELECT DISTINCT session_code, tag_name, true AS in_database
    FROM named_tag_uses SEMI JOIN newest_items USING (session_code) WHERE tag_name IS NOT NULL
)
SELECT tag_name, count(*) FILTER (in_api AND in_database) AS in_both,
    count(*) - count(in_database) AS api_only, count(*) - count(in_api) AS database_only,
    in_both / count(*) AS agreement
FROM reported FULL JOIN logged USING (session_code, tag_name) GROUP BY tag_name
