-- No flow is further from an entry than the longest route is long.
WITH RECURSIVE links AS (
    SELECT DISTINCT route[place - 1] AS source, route[place] AS target
    FROM (SELECT route, generate_subscripts(route, 1) AS place FROM newest_items)
),
ways(flow_name, hops, via_flow) AS (
    SELECT target, 0, source FROM links WHERE source IS NULL
    UNION
    SELECT target, hops + 1, source FROM ways JOIN links ON source = flow_name
    WHERE hops < (SELECT max(len(route)) FROM newest_items)
)
SELECT * FROM ways QUALIFY row_number() OVER (PARTITION BY flow_name ORDER BY hops, via_flow) = 1
