-- Final high-severity author alerts of the stream with a 2-minute watermark delay.
WITH m AS (SELECT *, max(dt) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS seen FROM page_creations),
r AS (SELECT *, floor(epoch(dt) / 60)::BIGINT * 60 AS p FROM m),
w AS (SELECT r.*, r.p - k.range * 60 AS ws FROM r CROSS JOIN range(0, 5) AS k),
a AS (SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, user_name, user_is_bot,
             count(*) AS total_pages_created, count(DISTINCT domain) AS unique_domains_count,
             max(user_edit_count) AS user_edit_count
      FROM w WHERE seen IS NULL OR to_timestamp(ws + 300) > seen - INTERVAL 2 MINUTE
      GROUP BY ws, user_name, user_is_bot)
SELECT *, 'high' AS severity FROM a
WHERE (total_pages_created > 10 AND user_is_bot IS NOT DISTINCT FROM false)
   OR (unique_domains_count > 1 AND user_edit_count IS NOT NULL AND user_edit_count <= total_pages_created)
