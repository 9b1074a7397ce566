-- Domain list at 2026-02-15 12:30 UTC: minute rows at 11:00, else at 12:00.
WITH a AS (
  SELECT to_timestamp(floor(epoch(dt) / 60) * 60) AS window_start, domain,
         count(*) AS new_page_count, count(DISTINCT user_name) AS unique_authors,
         CASE WHEN count(page_title) > 0
              THEN ((200 * sum(length(page_title)) + count(page_title)) // (2 * count(page_title)))::DOUBLE / 100
         END AS average_title_length
  FROM page_creations GROUP BY 1, 2),
t AS (SELECT *, new_page_count - coalesce(lag(new_page_count) OVER (PARTITION BY domain ORDER BY window_start),
                                          new_page_count) AS trend FROM a)
SELECT * FROM t WHERE window_start = TIMESTAMPTZ '2026-02-15 11:00:00+00'
UNION ALL
SELECT * FROM t WHERE window_start = TIMESTAMPTZ '2026-02-15 12:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM t WHERE window_start = TIMESTAMPTZ '2026-02-15 11:00:00+00')
