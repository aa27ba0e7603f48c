-- Outcomes of the sessions that entered each flow.
SELECT flow_name, count(*) AS sessions, count(*) FILTER (is_agent) AS agent_sessions,
    count(*) FILTER (is_contained) AS contained_sessions,
    count(*) FILTER (outcome = 'abandoned') AS abandoned_sessions,
    contained_sessions / sessions AS containment_rate, avg(duration_in_seconds) AS mean_seconds
FROM (
    SELECT *, unnest(if(len(route) > 0, list_distinct(route), [NULL])) AS flow_name
    FROM newest_items
)
GROUP BY flow_name
