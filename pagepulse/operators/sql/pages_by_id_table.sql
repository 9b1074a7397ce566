-- One row per page_id: latest arrival, then greatest dt, user, domain, title.
SELECT page_id, page_title, domain, user_name, user_is_bot, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY received_at DESC, dt DESC NULLS LAST,
                               user_name DESC NULLS LAST, domain DESC NULLS LAST, page_title DESC NULLS LAST,
                               user_is_bot DESC NULLS LAST) AS rn
  FROM page_creations) WHERE rn = 1
