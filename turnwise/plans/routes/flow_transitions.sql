-- Moves between flows; an index outside the route gives the null of an entry or exit.
WITH made AS (
    SELECT session_code, route[place] AS from_flow, route[place + 1] AS to_flow
    FROM (SELECT *, unnest(range(len(route) + 1)) AS place FROM newest_items WHERE len(route) > 0)
)
SELECT from_flow, to_flow, count(*) AS moves, count(DISTINCT session_code) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_flow) AS probability
FROM made GROUP BY from_flow, to_flow
