-- Bots with more than 50 pages in a 10-minute window sliding by 1 minute.
WITH r AS (SELECT *, floor(epoch(dt) / 60)::BIGINT * 60 AS p FROM page_creations WHERE user_is_bot),
w AS (SELECT r.*, r.p - k.range * 60 AS ws FROM r CROSS JOIN range(0, 10) AS k)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, user_name, count(*) AS bot_pages
FROM w GROUP BY ws, user_name HAVING count(*) > 50
