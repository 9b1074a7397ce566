-- Final bot floods of the stream with a 10-minute watermark delay.
WITH m AS (SELECT *, max(dt) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS seen FROM page_creations),
r AS (SELECT *, floor(epoch(dt) / 60)::BIGINT * 60 AS p FROM m WHERE user_is_bot),
w AS (SELECT r.*, r.p - k.range * 60 AS ws FROM r CROSS JOIN range(0, 10) AS k)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, user_name, count(*) AS bot_pages
FROM w WHERE seen IS NULL OR to_timestamp(ws + 600) > seen - INTERVAL 10 MINUTE
GROUP BY ws, user_name HAVING count(*) > 50
