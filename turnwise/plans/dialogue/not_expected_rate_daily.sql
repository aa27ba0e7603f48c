-- User inputs that were not understood, per date and channel.
WITH counted AS (
    SELECT original_session_code AS session_code,
        len([m FOR m IN doc.messages IF lower(m.type) = 'user_input']) AS inputs,
        len([m FOR m IN doc.messages IF lower(m.type) = 'user_input' AND m.isNe]) AS missed
    FROM newest_dialogues
)
SELECT date AS record_date, channel_name, count(*) AS sessions, sum(inputs)::BIGINT AS user_inputs,
    sum(missed)::BIGINT AS not_expected, count(*) FILTER (missed > 0) AS affected_sessions,
    not_expected / nullif(user_inputs, 0) AS not_expected_rate
FROM counted JOIN newest_items USING (session_code)
WHERE date IS NOT NULL GROUP BY date, channel_name
