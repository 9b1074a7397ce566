-- Titles of at most 3 or at least 40 code points.
SELECT page_title, page_id, user_name, user_is_bot, user_edit_count, domain, dt, 'low' AS severity
FROM page_creations WHERE length(page_title) <= 3 OR length(page_title) >= 40
