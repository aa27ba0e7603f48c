-- Uses and sessions per date and tag name.
WITH days AS (
    SELECT record_date, count(DISTINCT session_code) AS tagged FROM named_tag_uses GROUP BY ALL
)
SELECT record_date, tag_name, count(*) AS uses, count(DISTINCT session_code) AS sessions,
    count(*) FILTER (removed = 1) AS retired_uses, sessions / nullif(tagged, 0) AS session_share
FROM named_tag_uses JOIN days USING (record_date) GROUP BY record_date, tag_name, tagged
