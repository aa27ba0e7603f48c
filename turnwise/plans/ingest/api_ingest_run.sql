-- Rows and sessions per date in each of the four API tables.
WITH stored AS (
    SELECT 'conversation' AS table_name, date, original_session_code AS code, 1 AS row_count
    FROM stored_fetches
    UNION ALL
    SELECT 'message', date, original_session_code,
        greatest(list_sum([greatest(len(m.nlpResponses), 1) FOR m IN doc.messages]), 1)
    FROM stored_fetches
    UNION ALL
    SELECT 'tags', date, session_code,
        greatest(len(flows_travelled_names), 1) * greatest(len(tags), 1)
    FROM stored_items
    UNION ALL
    SELECT 'answer', date, session_code, 1 FROM stored_answers
)
SELECT table_name, date, sum(row_count)::BIGINT AS row_count, count(DISTINCT code) AS sessions
FROM stored GROUP BY table_name, date
