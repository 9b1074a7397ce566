-- Pages per domain and 5-minute bucket with the first two titles.
SELECT to_timestamp(floor(epoch(dt) / 300) * 300) AS window_start,
       to_timestamp(floor(epoch(dt) / 300) * 300 + 300) AS window_end, domain,
       count(*) AS new_page_count,
       list(page_title ORDER BY dt, page_id NULLS LAST, page_title NULLS LAST)[1:2] AS sample_pages
FROM page_creations GROUP BY 1, 2, 3
