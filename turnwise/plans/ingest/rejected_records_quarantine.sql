-- Every unreadable or dateless API record.
SELECT 'conversation_list' AS source, item_id AS record_id, run_at, 'no_date' AS reason,
    conversation_started_at AS raw_text
FROM items WHERE date IS NULL
UNION ALL
SELECT 'conversation_details', fetch_id, run_at, 'unreadable', body
FROM fetches WHERE object_text IS NULL
UNION ALL
SELECT 'message_pages', listing_id, run_at,
    if(object_text IS NULL, 'unreadable', 'no_content'), body
FROM parsed_pages WHERE doc.content IS NULL
UNION ALL
SELECT 'message_pages', listing_id, run_at, 'no_date', item.deliveredAt
FROM page_items WHERE date IS NULL
