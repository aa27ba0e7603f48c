-- Each date's ten answers with the most distinct messages.
WITH given AS (
    SELECT *, count(DISTINCT message_id) OVER (PARTITION BY date) AS day_messages
    FROM stored_answers WHERE answer_name IS NOT NULL AND message_id IS NOT NULL
),
counts AS (
    SELECT date, answer_name, count(DISTINCT message_id) AS messages,
        count(DISTINCT session_code) AS sessions, messages / min(day_messages) AS share
    FROM given GROUP BY date, answer_name
)
SELECT date,
    (row_number() OVER (PARTITION BY date ORDER BY messages DESC, answer_name))::INT AS answer_rank,
    answer_name, messages, sessions, share
FROM counts QUALIFY answer_rank <= 10
