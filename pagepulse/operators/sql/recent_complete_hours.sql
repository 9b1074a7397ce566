-- Events of 06:00 to 12:00 UTC on 2026-02-15 (as_of 12:30), labelled by hour.
SELECT page_title, page_id, user_name, user_is_bot, user_edit_count, domain, dt, date_trunc('hour', dt) AS hour
FROM page_creations
WHERE user_name IS NOT NULL
  AND dt >= TIMESTAMPTZ '2026-02-15 06:00:00+00' AND dt < TIMESTAMPTZ '2026-02-15 12:00:00+00'
