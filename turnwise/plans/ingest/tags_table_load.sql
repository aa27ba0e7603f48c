-- The surviving list items, one row per flow and tag.
WITH by_flow AS (
    SELECT *, unnest(if(len(flows_travelled_names) > 0, flows_travelled_names, [NULL])) AS flow
    FROM stored_items
),
by_tag AS (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM by_flow)
SELECT channel.bot_uuid AS bot_uuid, channel_name, channel.uuid AS channel_uuid,
    conversation_started_at, duration_in_seconds, flows_travelled, satisfaction, session_code,
    user_message, user_messages, flow AS flows_travelled_name, tag.name AS tag_name,
    tag.uuid AS tag_uuid, date
FROM by_tag
