-- Every subset of every basket's frequent tags, counted.
WITH RECURSIVE basket_count AS (SELECT count(*) AS n FROM newest_items),
held AS (
    SELECT * FROM (SELECT session_code, unnest(tag_names) AS tag FROM newest_items)
    QUALIFY count(*) OVER (PARTITION BY tag) >= greatest(2, (SELECT n FROM basket_count) / 100)
),
subsets(session_code, names) AS (
    SELECT session_code, [tag] FROM held
    UNION ALL
    SELECT session_code, list_append(names, tag) FROM subsets JOIN held USING (session_code)
    WHERE tag > names[-1]
),
frequent AS (
    SELECT names, count(*) AS sessions FROM subsets GROUP BY names
    HAVING count(*) >= greatest(2, (SELECT n FROM basket_count) / 100)
),
rules AS (
    SELECT [t FOR t IN names IF t <> consequent] AS antecedent, consequent, sessions
    FROM (SELECT *, unnest(names) AS consequent FROM frequent)
)
SELECT r.*, r.sessions / a.sessions AS confidence,
    confidence / (c.sessions / (SELECT n FROM basket_count)) AS lift
FROM rules r JOIN frequent a ON a.names = antecedent JOIN frequent c ON c.names = [consequent]
WHERE 2 * r.sessions >= a.sessions
