-- Every element of a readable page's content.
SELECT run_at, item.sessionCode AS session_code,
    item.conversationStartedAt AS conversation_started_at,
    item.durationInSeconds AS duration_in_seconds, item.flowsTravelled AS flows_travelled,
    item.flowsTravelledNames AS flows_travelled_names, item.satisfaction AS satisfaction,
    item.userMessage AS user_message, item.userMessages AS user_messages, item.tags AS tags,
    CASE WHEN item.channel IS NOT NULL THEN
        {'bot_uuid': item.channel.botUuid, 'name': item.channel.name, 'uuid': item.channel.uuid}
    END AS channel
FROM paged_items
