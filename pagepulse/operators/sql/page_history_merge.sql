-- The stored per-user table upserted with the new page-table rows.
WITH new AS (
  SELECT user_name, page_id, user_is_bot, dt, domain, page_title FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, dt ORDER BY received_at DESC, page_id DESC NULLS LAST,
                                 domain DESC NULLS LAST, page_title DESC NULLS LAST, user_is_bot DESC NULLS LAST) AS rn
    FROM page_creations WHERE user_name IS NOT NULL) WHERE rn = 1),
old AS (
  SELECT user_name, page_id, user_is_bot, dt, domain, page_title FROM (
    SELECT *, row_number() OVER (PARTITION BY user_name, dt ORDER BY page_id DESC NULLS LAST,
                                 domain DESC NULLS LAST, page_title DESC NULLS LAST, user_is_bot DESC NULLS LAST) AS rn
    FROM page_history) WHERE rn = 1)
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.user_name = old.user_name AND new.dt = old.dt)
