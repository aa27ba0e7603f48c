-- The rows of each table that fail each check.
WITH checks AS (
    SELECT 'user_interaction' AS table_name, count(*) AS checked_rows, MAP {
        'no_session': count(*) FILTER (coalesce(session_code, '') = ''),
        'no_date': count(*) - count(create_date),
        'bad_sender': count(*) - count(*) FILTER (user_sent IN (0, 1))
    } AS failures
    FROM user_interaction
    UNION ALL
    SELECT 'genai_requests_usage', count(*), MAP {
        'no_session': count(*) FILTER (coalesce(c.session_code, '') = ''),
        'no_date': count(*) - count(create_date),
        'unknown_session': count(*) FILTER (c.session_code <> '' AND s.session_code IS NULL),
        'bad_tokens': count(*) - count(*) FILTER (used_tokens >= 0)
    }
    FROM model_calls c LEFT JOIN session_spans s ON c.session_code = s.session_code
    UNION ALL
    SELECT 'tag_use', count(*), MAP {
        'no_session': count(*) FILTER (coalesce(u.session_code, '') = ''),
        'no_date': count(*) - count(u.create_date),
        'unknown_session': count(*) FILTER (u.session_code <> '' AND s.session_code IS NULL),
        'unknown_tag': count(*) - count(t.tag_id),
        'unknown_interaction': count(u.interaction_id) - count(i.interaction_id)
    }
    FROM tag_use u
    LEFT JOIN session_spans s ON u.session_code = s.session_code
    LEFT JOIN tag_catalog t ON u.tag_id = t.tag_id
    LEFT JOIN user_interaction i ON u.interaction_id = i.interaction_id
)
SELECT table_name, unnest(map_keys(failures)) AS check_name, checked_rows,
    unnest(map_values(failures)) AS failed_rows
FROM checks
