-- Final per-minute domain activity of the stream (2-minute delay) with its trend.
WITH m AS (SELECT *, max(dt) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS seen FROM page_creations),
k AS (SELECT *, to_timestamp(floor(epoch(dt) / 60) * 60) AS window_start FROM m),
a AS (SELECT window_start, domain, count(*) AS new_page_count, count(DISTINCT user_name) AS unique_authors,
             CASE WHEN count(page_title) > 0
                  THEN ((200 * sum(length(page_title)) + count(page_title)) // (2 * count(page_title)))::DOUBLE / 100
             END AS average_title_length
      FROM k WHERE seen IS NULL OR window_start + INTERVAL 1 MINUTE > seen - INTERVAL 2 MINUTE GROUP BY 1, 2)
SELECT *, new_page_count - coalesce(lag(new_page_count) OVER (PARTITION BY domain ORDER BY window_start),
                                    new_page_count) AS trend
FROM a
