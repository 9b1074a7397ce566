-- Seconds since the same author's previous page.
SELECT user_name, page_id, dt, prev_dt, floor(epoch(dt))::BIGINT - floor(epoch(prev_dt))::BIGINT AS time_diff
FROM (SELECT user_name, page_id, dt,
             lag(dt) OVER (PARTITION BY user_name ORDER BY dt, page_id) AS prev_dt
      FROM page_creations WHERE user_name IS NOT NULL)
