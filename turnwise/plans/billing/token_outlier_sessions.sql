-- Sessions above three quartile ranges over their feature's third quartile.
WITH totals AS (
    SELECT feature, session_code, count(*) AS requests, sum(used_tokens)::BIGINT AS total_tokens
    FROM model_calls WHERE session_code IS NOT NULL AND used_tokens IS NOT NULL GROUP BY ALL
),
features AS (
    SELECT feature, sum(total_tokens) AS feature_tokens,
        list(total_tokens ORDER BY total_tokens)[(count(*) + 3) // 4] AS q1,
        list(total_tokens ORDER BY total_tokens)[(3 * count(*) + 3) // 4] AS q3
    FROM totals GROUP BY feature
)
SELECT t.*, q3 + 3 * (q3 - q1) AS fence, total_tokens / nullif(feature_tokens, 0) AS token_share
FROM totals t JOIN features f ON t.feature IS NOT DISTINCT FROM f.feature
WHERE total_tokens > fence
