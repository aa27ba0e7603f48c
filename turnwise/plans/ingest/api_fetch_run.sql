-- How each request would end, and each task up to its first failed or last page.
WITH pages AS (
    SELECT 'conversation_pages' AS source, run_at, listing_id, page_no, body FROM conversation_pages
    UNION ALL SELECT 'message_pages', run_at, listing_id, page_no, body FROM message_pages
),
responses AS (
    SELECT source, run_at, listing_id::VARCHAR AS task, page_no, body,
        coalesce(json_type(page, '$.content') = 'ARRAY' AND json_type(page, '$.last') = 'BOOLEAN', false)
            AS usable,
        json_array_length(page, '$.content') AS items, (page ->> '$.last') = 'true' AS is_last
    FROM (SELECT *, try_cast(body AS JSON) AS page FROM pages)
    UNION ALL
    SELECT 'conversation_details', run_at, original_session_code, 0, body, object_text IS NOT NULL, 1, true
    FROM fetches
),
tasks AS (
    SELECT source, run_at, listing_id::VARCHAR AS task, count(*) AS longest FROM pages GROUP BY ALL
    UNION
    SELECT 'conversation_details', run_at, session_code, 0 FROM conversation_list
    WHERE session_code IS NOT NULL
),
requests AS (
    SELECT source, run_at, task, page_no, count(*) FILTER (NOT usable) AS faults,
        faults < 2 AND count(*) FILTER (usable) > 0 AS answered,
        if(answered, faults + 1, 2) AS attempts,
        arg_min(items, body) FILTER (usable) AS item_count,
        NOT answered OR arg_min(is_last, body) FILTER (usable) AS ends
    FROM (SELECT *, unnest(range(longest + 1)) AS page_no FROM tasks)
    LEFT JOIN responses USING (source, run_at, task, page_no)
    GROUP BY source, run_at, task, page_no
),
made AS (
    SELECT * FROM requests
    QUALIFY page_no <= min(page_no) FILTER (ends) OVER (PARTITION BY source, run_at, task)
),
outcomes AS (
    SELECT source, run_at, bool_and(answered) AS finished, sum(attempts) AS attempts,
        count(*) AS bodies, sum(item_count) AS item_count
    FROM made GROUP BY source, run_at, task
)
SELECT source, run_at, count(*) AS tasks, count(*) FILTER (NOT finished) AS failed_tasks,
    sum(attempts)::BIGINT AS attempts, sum(if(finished, bodies, 0))::BIGINT AS landed_bodies,
    sum(if(finished, item_count, 0))::BIGINT AS landed_items
FROM outcomes GROUP BY source, run_at
