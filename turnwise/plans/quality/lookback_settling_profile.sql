-- Every pair of a run and a session that it and the run before cover, counted by age.
WITH versions AS (
    SELECT run_at, item.sessionCode AS code, date,
        {'seconds': item.durationInSeconds, 'rating': item.satisfaction,
            'tags': coalesce(list_sort(list_distinct([t.name FOR t IN item.tags])), [])} AS version
    FROM paged_items WHERE item.sessionCode IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, item.sessionCode, date
        ORDER BY listing_id DESC, page_no DESC, body DESC, place DESC) = 1
),
revisions AS (
    SELECT *, lag(run_at) OVER history IS NOT NULL
        AND lag(version) OVER history IS DISTINCT FROM version AS differs
    FROM versions WINDOW history AS (PARTITION BY code, date ORDER BY run_at)
),
runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous,
        timezone('Canada/Eastern', run_at)::DATE AS today
    FROM versions GROUP BY run_at
),
sessions AS (SELECT code, date, min(run_at) AS first_run, max(run_at) AS last_run FROM versions GROUP BY ALL),
ages AS (
    SELECT (r.today - s.date)::INT AS age_days, count(*) AS checks,
        count(*) FILTER (s.first_run = r.run_at) AS added,
        count(*) FILTER (s.last_run = r.previous) AS removed,
        count(*) FILTER (v.differs) AS changed
    FROM runs r JOIN runs p ON p.run_at = r.previous
    JOIN sessions s ON s.date >= r.today - 30 AND s.date < p.today
    LEFT JOIN revisions v ON v.run_at = r.run_at AND v.code = s.code AND v.date = s.date
    GROUP BY 1
)
SELECT *, (added + removed + changed) / checks AS event_rate,
    coalesce(sum(added + removed + changed) OVER older
        / nullif(sum(added + removed + changed) OVER (), 0), 0)::DOUBLE AS missed_share
FROM ages WINDOW older AS (ORDER BY age_days ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
