-- Each session's newest document that holds messages.
SELECT original_session_code, fetch_id, run_at, doc.sessionCode AS session_code,
    [m.content FOR m IN doc.messages IF lower(m.type) = 'text'] AS left_channel,
    [m.content FOR m IN doc.messages IF lower(m.type) = 'user_input'] AS right_channel
FROM newest_dialogues
