-- Each use counts in the four hour-long windows that hold it.
WITH spread AS (
    SELECT tag_name, floor(epoch(create_date) / 900) * 900 - unnest([0, 900, 1800, 2700]) AS began
    FROM named_tag_uses WHERE tag_name IS NOT NULL AND create_date IS NOT NULL
)
SELECT to_timestamp(began) AS window_start, to_timestamp(began + 3600) AS window_end, tag_name,
    count(*) AS uses
FROM spread GROUP BY began, tag_name
