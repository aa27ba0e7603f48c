-- The surviving fetches, one row per message and response.
WITH by_message AS (
    SELECT *, unnest(if(len(doc.messages) > 0, doc.messages, [NULL])) AS m FROM stored_fetches
),
by_response AS (
    SELECT *, unnest(if(len(m.nlpResponses) > 0, m.nlpResponses, [NULL])) AS r FROM by_message
)
SELECT doc.channel.botUuid AS bot_uuid, doc.channel.name AS channel_name,
    doc.channel.description AS channel_description, original_session_code,
    doc.sessionCode AS session_code, m.messageId AS message_id, m.type AS type,
    m.content AS content, m.intent AS intent, m.isNe AS is_ne, r.responseType AS response_type,
    r.responseName AS response_name, conversation_started_at, date
FROM by_response
