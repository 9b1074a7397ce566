-- Titles with a link, a phone-like number or seven digits.
SELECT page_title, page_id, user_name, user_is_bot, user_edit_count, domain, dt, 'medium' AS severity
FROM page_creations
WHERE regexp_matches(page_title, 'https?://\S+')
   OR regexp_matches(page_title, '\+?\d{1,4}?[-.\s]?\(?\d{1,3}?\)?[-.\s]?\d{1,4}[-.\s]?\d{1,4}')
   OR regexp_matches(page_title, '(\d.*){7,}')
