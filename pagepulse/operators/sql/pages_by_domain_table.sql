-- One row per (domain, dt, page_id): latest arrival, then greatest user, title.
SELECT domain, dt, page_id, page_title, user_name, user_is_bot FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, dt, page_id ORDER BY received_at DESC,
                               user_name DESC NULLS LAST, page_title DESC NULLS LAST, user_is_bot DESC NULLS LAST) AS rn
  FROM page_creations WHERE domain IS NOT NULL) WHERE rn = 1
