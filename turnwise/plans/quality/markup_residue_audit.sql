-- What cleaning removes and leaves, per channel and sender.
SELECT channel_name, user_sent, count(*) AS texts,
    count(*) FILTER (clean_text <> text) AS changed_texts,
    count(*) FILTER (text <> '' AND clean_text = '') AS emptied_texts,
    sum(length(text) - length(clean_text))::BIGINT AS removed_characters,
    count(*) FILTER (regexp_matches(clean_text, '[<>]')) AS bracket_texts,
    count(*) FILTER (regexp_matches(clean_text, '&#?[A-Za-z0-9]+;')) AS entity_texts
FROM interactions WHERE text IS NOT NULL GROUP BY channel_name, user_sent
