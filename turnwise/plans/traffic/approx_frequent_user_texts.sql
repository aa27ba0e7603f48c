-- The texts that make up at least half a percent of all user messages.
SELECT text, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM user_interaction WHERE user_sent = 1 AND text IS NOT NULL GROUP BY text
QUALIFY estimated_count * 200 >= total_messages
