-- Each model call with the latest user message of its session that is not after it.
SELECT request_id, c.session_code, used_tokens, interaction_id,
    (epoch_us(c.create_date) - micros) / 1000000 AS delay_seconds
FROM model_calls c LEFT JOIN (SELECT * FROM interactions WHERE user_sent = 1) m
    ON c.session_code = m.session_code AND m.create_date <= c.create_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY micros DESC, interaction_id DESC) = 1
