-- The fetches that survive range replacement, with each side of the conversation.
SELECT fetch_id, original_session_code, doc.sessionCode AS session_code,
    doc.channel.name AS channel_name, conversation_started_at,
    [m.content FOR m IN doc.messages IF lower(m.type) = 'text'] AS left_channel,
    [m.content FOR m IN doc.messages IF lower(m.type) = 'user_input'] AS right_channel,
    body AS raw_api_response, date
FROM stored_fetches
