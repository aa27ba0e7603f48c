-- The hundred phrases that went unrecognised in the most sessions.
WITH counts AS (
    SELECT trim(regexp_replace(lower(message.content), '[ \t\n\r]+', ' ', 'g'), ' ') AS phrase,
        count(*) AS inputs, count(DISTINCT original_session_code) AS sessions
    FROM newest_messages WHERE kind = 'user_input' AND message.isNe AND phrase <> '' GROUP BY phrase
)
SELECT (row_number() OVER (ORDER BY sessions DESC, inputs DESC, phrase))::INT AS phrase_rank, *
FROM counts QUALIFY phrase_rank <= 100
