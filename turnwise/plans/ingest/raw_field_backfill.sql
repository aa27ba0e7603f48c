-- The language and message confidences of the stored conversations.
SELECT fetch_id, original_session_code, date, doc.language AS language,
    coalesce(list_count([m.confidence FOR m IN doc.messages]), 0) AS scored_messages,
    list_min([m.confidence FOR m IN doc.messages]) AS min_confidence
FROM stored_fetches
