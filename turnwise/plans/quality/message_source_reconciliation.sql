-- Each session's bot message ids in its newest document against those in the message pages.
WITH written AS (
    SELECT DISTINCT original_session_code AS session_code, message.messageId AS id,
        true AS in_detail
    FROM newest_messages WHERE kind = 'text' AND id IS NOT NULL
),
delivered AS (
    SELECT DISTINCT session_code, message_id AS id, true AS in_pages
    FROM delivered_answers WHERE session_code IS NOT NULL AND id IS NOT NULL
)
SELECT session_code, count(*) FILTER (in_detail AND in_pages) AS in_both,
    count(*) - count(in_pages) AS detail_only, count(*) - count(in_detail) AS pages_only
FROM written FULL JOIN delivered USING (session_code, id)
GROUP BY session_code HAVING in_both < count(*)
