-- The 25 sessions with the smallest digest in each channel and outcome.
SELECT session_code, channel_name, outcome, count(*) OVER stratum AS stratum_sessions,
    stratum_sessions / least(stratum_sessions, 25) AS weight
FROM newest_items
WINDOW stratum AS (PARTITION BY channel_name, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256(session_code)) <= 25
