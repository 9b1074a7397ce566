-- One row per (user_name, dt, page_id): latest arrival, then greatest domain, title.
SELECT user_name, page_id, user_is_bot, dt, domain, page_title FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name, dt, page_id ORDER BY received_at DESC,
                               domain DESC NULLS LAST, page_title DESC NULLS LAST, user_is_bot DESC NULLS LAST) AS rn
  FROM page_creations WHERE user_name IS NOT NULL) WHERE rn = 1
