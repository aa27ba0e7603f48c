-- Everything that each session can reach through links in either direction.
WITH RECURSIVE given AS (
    SELECT original_session_code AS a, coalesce(doc.sessionCode, original_session_code) AS b
    FROM fetches WHERE original_session_code IS NOT NULL AND object_text IS NOT NULL
),
links AS (SELECT a, b FROM given UNION SELECT b, a FROM given),
reach(session_code, other) AS (
    SELECT a, a FROM links UNION SELECT session_code, b FROM reach JOIN links ON a = other
)
SELECT session_code, min(other) AS case_code, count(*) AS case_size FROM reach GROUP BY session_code
