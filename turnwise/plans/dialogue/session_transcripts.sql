-- Each session's lines in pages of 100.
WITH numbered AS (
    SELECT session_code, create_date,
        row_number() OVER (PARTITION BY session_code ORDER BY create_date, interaction_id) AS place,
        CASE user_sent WHEN 1 THEN 'user: ' WHEN 0 THEN 'bot: ' ELSE 'other: ' END
            || coalesce(clean_text, '') AS line
    FROM placed_interactions
)
SELECT session_code, ((place + 99) // 100)::INT AS page_no, min(create_date) AS started_at,
    list(line ORDER BY place) AS lines
FROM numbered GROUP BY ALL
