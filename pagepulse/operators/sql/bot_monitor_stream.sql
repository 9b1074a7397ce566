-- The stream's bot-share minutes (share above 0.8) and bot floods in one feed.
WITH m AS (SELECT window_start, window_end,
                  CASE WHEN bot_count + human_count > 0
                       THEN ((20000 * bot_count + bot_count + human_count) // (2 * (bot_count + human_count)))::DOUBLE / 100
                  END AS share
           FROM {{bot_activity_stream}})
SELECT 'bot_share' AS alert_type, window_start, window_end, NULL::VARCHAR AS user_name, share AS measure
FROM m WHERE share > 0.8
UNION ALL
SELECT 'bot_flood', window_start, window_end, user_name, bot_pages::DOUBLE FROM {{bot_floods_stream}}
