-- Bot-share minutes and bot floods in one feed.
SELECT 'bot_share' AS alert_type, window_start, window_end, NULL::VARCHAR AS user_name, bot_activity AS measure
FROM {{bot_share_alerts}}
UNION ALL
SELECT 'bot_flood', window_start, window_end, user_name, bot_pages::DOUBLE FROM {{bot_floods}}
