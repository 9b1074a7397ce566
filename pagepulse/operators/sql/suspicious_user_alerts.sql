-- Busy humans and new accounts on several domains, per 5-minute sliding window.
WITH r AS (SELECT *, floor(epoch(dt) / 60)::BIGINT * 60 AS p FROM page_creations),
w AS (SELECT r.*, r.p - k.range * 60 AS ws FROM r CROSS JOIN range(0, 5) AS k),
a AS (SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, user_name, user_is_bot,
             count(*) AS total_pages_created, count(DISTINCT domain) AS unique_domains_count,
             max(user_edit_count) AS user_edit_count
      FROM w GROUP BY ws, user_name, user_is_bot)
SELECT *, 'high' AS severity FROM a
WHERE (total_pages_created > 10 AND user_is_bot IS NOT DISTINCT FROM false)
   OR (unique_domains_count > 1 AND user_edit_count IS NOT NULL AND user_edit_count <= total_pages_created)
