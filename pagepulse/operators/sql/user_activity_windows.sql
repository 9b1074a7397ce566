-- Per author and 5-minute window sliding by 1 minute.
WITH r AS (SELECT *, floor(epoch(dt) / 60)::BIGINT * 60 AS p FROM page_creations),
w AS (SELECT r.*, r.p - k.range * 60 AS ws FROM r CROSS JOIN range(0, 5) AS k)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, user_name, user_is_bot,
       count(*) AS total_pages_created, count(DISTINCT domain) AS unique_domains_count,
       max(user_edit_count) AS user_edit_count
FROM w GROUP BY ws, user_name, user_is_bot
