-- Model calls whose code is not that of any dated interaction.
SELECT record_date,
    CASE WHEN session_code IS NULL THEN 'no_session'
        WHEN lower(trim(session_code, ' '))
            IN (SELECT lower(trim(session_code, ' ')) FROM placed_interactions)
            THEN 'miswritten_session'
        ELSE 'unknown_session' END AS cause,
    count(*) AS requests, coalesce(sum(used_tokens), 0)::BIGINT AS tokens
FROM model_calls ANTI JOIN placed_interactions USING (session_code) GROUP BY 1, 2
