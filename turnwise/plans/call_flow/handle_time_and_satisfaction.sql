-- Duration percentiles and ratings per channel and outcome.
WITH groups AS (
    SELECT channel_name, outcome, count(*) AS sessions,
        list(duration_in_seconds ORDER BY duration_in_seconds) FILTER (duration_in_seconds >= 0)
            AS durations,
        list(list_position(['1', '2', '3', '4', '5'], trim(satisfaction, ' '))) AS marks
    FROM newest_items GROUP BY channel_name, outcome
)
SELECT channel_name, outcome, sessions, durations[(len(durations) + 1) // 2] AS p50_seconds,
    durations[(9 * len(durations) + 9) // 10] AS p90_seconds, list_count(marks) AS ratings,
    list_avg(marks) AS mean_rating
FROM groups
