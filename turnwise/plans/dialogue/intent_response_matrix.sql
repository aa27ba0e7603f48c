-- The answers in the bot message that directly follows each intent.
WITH pairs AS (
    SELECT u.original_session_code, u.message.intent AS intent, b.answers,
        count(*) OVER (PARTITION BY u.message.intent) AS intent_exchanges
    FROM newest_messages u JOIN newest_messages b
        ON u.original_session_code = b.original_session_code AND b.place = u.place + 1
    WHERE u.kind = 'user_input' AND u.message.intent IS NOT NULL AND b.kind = 'text'
)
SELECT intent, answer_name, count(*) AS exchanges,
    count(DISTINCT original_session_code) AS sessions, count(*) / min(intent_exchanges) AS share
FROM (
    SELECT *, unnest(if(len(answers) > 0, list_distinct(answers), [NULL])) AS answer_name FROM pairs
)
GROUP BY intent, answer_name
