-- Terms that the SQL statements of the jobs have in common. Each statement is appended to this.
WITH interactions AS (
    SELECT *,
        timezone('UTC', create_date)::DATE AS record_date,
        epoch_us(create_date) AS micros,
        floor(epoch_us(create_date) / 1000000)::BIGINT AS whole_second,
        regexp_replace(text, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g') AS clean_text
    FROM user_interaction
),
placed_interactions AS (
    SELECT * FROM interactions WHERE session_code IS NOT NULL AND create_date IS NOT NULL
),
model_calls AS (
    SELECT *, timezone('UTC', create_date)::DATE AS record_date FROM genai_requests_usage
),
named_tag_uses AS (
    SELECT u.*, timezone('UTC', u.create_date)::DATE AS record_date, c.tag_name, c.removed
    FROM tag_use u LEFT JOIN tag_catalog c USING (tag_id)
),
session_spans AS (
    SELECT session_code,
        min(create_date) AS start_date,
        max(create_date) AS end_date,
        max(whole_second) - min(whole_second) AS seconds,
        (seconds * 10 + 3) // 6 AS minute_hundredths
    FROM interactions GROUP BY session_code
),
session_tokens AS (
    SELECT session_code, round(avg(used_tokens)) AS mean_tokens
    FROM genai_requests_usage GROUP BY session_code
),
billing_lines AS (
    SELECT d.*, s.seconds, s.minute_hundredths, t.mean_tokens,
        count(*) OVER (PARTITION BY d.session_code) AS billed_days
    FROM (
        SELECT record_date, session_code,
            count(*) FILTER (user_sent = 1) AS requests,
            max(whole_second) - min(whole_second) AS day_seconds
        FROM interactions WHERE create_date IS NOT NULL GROUP BY record_date, session_code
    ) d
    JOIN session_spans s ON d.session_code IS NOT DISTINCT FROM s.session_code
    LEFT JOIN session_tokens t ON d.session_code = t.session_code
),
billing_days AS (
    SELECT record_date,
        sum(minute_hundredths) / 100 AS total_duration_minutes,
        sum(mean_tokens) AS token_usage,
        count(session_code) AS conversation_count,
        nullif(sum(requests), 0)::BIGINT AS text_request,
        round(sum(minute_hundredths) / nullif(conversation_count, 0)) / 100 AS duration_average,
        round(100 * text_request / nullif(conversation_count, 0)) / 100 AS text_request_average
    FROM billing_lines GROUP BY record_date
),
items AS (
    SELECT *,
        CASE WHEN conversation_started_at NOT LIKE '0000%' THEN
            try_cast(regexp_extract(conversation_started_at, '^\d{4}-\d\d-\d\d') AS DATE)
        END AS date,
        channel.name AS channel_name,
        coalesce(list_sort(list_distinct([t.name FOR t IN tags])), []) AS tag_names,
        coalesce([f FOR f IN flows_travelled_names IF f IS NOT NULL], []) AS route,
        list_contains(tag_names, '#connect_to_agent') AS is_agent,
        list_contains(tag_names, '#issue_resolved') AS is_contained,
        list_contains(tag_names, '#connect_to_agent_requested') AS is_requested,
        list_intersect(tag_names, ['#genesys_call_drop', '#cant_hear_other_person',
            '#app_cant_open', '#update_install_software']) AS design_tags,
        CASE WHEN is_agent AND is_contained THEN 'both' WHEN is_agent THEN 'agent'
            WHEN is_contained THEN 'contained' ELSE 'abandoned' END AS outcome
    FROM conversation_list
),
newest_items AS (
    SELECT * FROM items WHERE session_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_code ORDER BY run_at DESC, item_id DESC) = 1
),
item_ranges AS (
    SELECT run_at, min(date) AS lowest, max(date) AS highest
    FROM items WHERE date IS NOT NULL GROUP BY run_at
),
stored_items AS (
    SELECT i.* FROM items i
    ANTI JOIN item_ranges r ON r.run_at > i.run_at AND i.date BETWEEN r.lowest AND r.highest
    WHERE i.date IS NOT NULL
),
fetches AS (
    SELECT *,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS object_text,
        from_json(object_text, '{
            "sessionCode": "VARCHAR", "language": "VARCHAR",
            "channel": {"botUuid": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR"},
            "messages": [{"messageId": "VARCHAR", "type": "VARCHAR", "content": "VARCHAR",
                "intent": "VARCHAR", "isNe": "BOOLEAN", "confidence": "DOUBLE",
                "nlpResponses": [{"responseType": "VARCHAR", "responseName": "VARCHAR"}]}]
        }') AS doc
    FROM conversation_details
),
dated_fetches AS (
    SELECT f.*, i.conversation_started_at, i.date
    FROM fetches f JOIN (
        SELECT * FROM items
        QUALIFY row_number() OVER (PARTITION BY run_at, session_code ORDER BY item_id DESC) = 1
    ) i ON f.run_at = i.run_at AND f.original_session_code = i.session_code
    WHERE f.object_text IS NOT NULL AND i.date IS NOT NULL
),
stored_fetches AS (
    SELECT f.* FROM dated_fetches f ANTI JOIN (
        SELECT run_at, min(date) AS lowest, max(date) AS highest FROM dated_fetches GROUP BY run_at
    ) r ON r.run_at > f.run_at AND f.date BETWEEN r.lowest AND r.highest
),
newest_dialogues AS (
    SELECT * FROM fetches WHERE original_session_code IS NOT NULL AND doc.messages IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY original_session_code ORDER BY run_at DESC, fetch_id DESC) = 1
),
newest_messages AS (
    SELECT *, lower(message.type) AS kind,
        [r.responseName FOR r IN message.nlpResponses
            IF r.responseType = 'ANSWER' AND r.responseName IS NOT NULL] AS answers
    FROM (
        SELECT original_session_code, unnest(doc.messages) AS message,
            generate_subscripts(doc.messages, 1)::INT AS place
        FROM newest_dialogues
    )
),
parsed_pages AS (
    SELECT *,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS object_text,
        from_json(object_text, '{"last": "BOOLEAN", "content": [{"messageId": "VARCHAR",
            "sessionCode": "VARCHAR", "deliveredAt": "VARCHAR", "locale": "VARCHAR",
            "answerNames": ["VARCHAR"]}]}') AS doc
    FROM message_pages
),
page_items AS (
    SELECT *,
        CASE WHEN item.deliveredAt NOT LIKE '0000%' THEN
            try_cast(regexp_extract(item.deliveredAt, '^\d{4}-\d\d-\d\d') AS DATE)
        END AS date
    FROM (SELECT run_at, listing_id, unnest(doc.content) AS item FROM parsed_pages)
),
delivered_answers AS (
    SELECT run_at, item.messageId AS message_id, item.sessionCode AS session_code,
        item.deliveredAt AS delivered_at, item.locale AS locale,
        unnest(if(len(item.answerNames) > 0, item.answerNames, [NULL])) AS answer_name, date
    FROM page_items
),
stored_answers AS (
    SELECT a.* EXCLUDE (run_at) FROM delivered_answers a ANTI JOIN (
        SELECT run_at, min(date) AS lowest, max(date) AS highest FROM page_items GROUP BY run_at
    ) r ON r.run_at > a.run_at AND a.date BETWEEN r.lowest AND r.highest
    WHERE a.date IS NOT NULL
),
list_pages AS (
    SELECT *, from_json(CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END,
        '{"content": [{"sessionCode": "VARCHAR", "conversationStartedAt": "VARCHAR",
            "durationInSeconds": "BIGINT", "flowsTravelled": "VARCHAR",
            "flowsTravelledNames": ["VARCHAR"], "satisfaction": "VARCHAR", "userMessage": "VARCHAR",
            "userMessages": "VARCHAR", "tags": [{"name": "VARCHAR", "uuid": "VARCHAR"}],
            "channel": {"botUuid": "VARCHAR", "name": "VARCHAR", "uuid": "VARCHAR"},
            "authenticated": "BOOLEAN", "waitSeconds": "BIGINT", "sentiment": "DOUBLE",
            "device": {"kind": "VARCHAR", "version": "BIGINT"}, "ticketNumbers": ["BIGINT"]}]}') AS doc
    FROM conversation_pages
),
paged_items AS (
    SELECT *,
        CASE WHEN item.conversationStartedAt NOT LIKE '0000%' THEN
            try_cast(regexp_extract(item.conversationStartedAt, '^\d{4}-\d\d-\d\d') AS DATE)
        END AS date
    FROM (
        SELECT run_at, listing_id, page_no, body, unnest(doc.content) AS item,
            generate_subscripts(doc.content, 1) AS place
        FROM list_pages
    )
)
