-- Whether each listing's good pages run from 0 to a single last page.
WITH landed AS (
    SELECT *, CASE WHEN doc.content IS NOT NULL THEN page_no::BIGINT END AS good_page
    FROM parsed_pages
)
SELECT run_at, listing_id, count(*) AS landed_rows, count(*) - count(good_page) AS bad_rows,
    count(DISTINCT good_page) AS pages,
    count(good_page) - count(DISTINCT good_page) AS repeated_rows,
    greatest(max(good_page) + 1, 0) - count(DISTINCT good_page) FILTER (good_page >= 0)
        AS missing_pages,
    count(DISTINCT good_page) FILTER (doc.last) AS last_pages,
    coalesce(sum(len(doc.content)), 0)::BIGINT AS item_count,
    missing_pages = 0 AND last_pages = 1 AND max(good_page) FILTER (doc.last) = max(good_page)
        AS complete
FROM landed GROUP BY run_at, listing_id
