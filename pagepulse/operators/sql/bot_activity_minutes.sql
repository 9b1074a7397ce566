-- Bot and human pages per minute with the bot share.
WITH c AS (
  SELECT to_timestamp(floor(epoch(dt) / 60) * 60) AS window_start,
         count(*) FILTER (WHERE user_is_bot) AS bot_count,
         count(*) FILTER (WHERE NOT user_is_bot) AS human_count
  FROM page_creations GROUP BY 1),
s AS (SELECT *, CASE WHEN bot_count + human_count > 0
                     THEN ((20000 * bot_count + bot_count + human_count) // (2 * (bot_count + human_count)))::DOUBLE / 100
                END AS bot_activity FROM c)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, bot_count, human_count, bot_activity,
       bot_activity::VARCHAR || '%' AS bot_activity_percentage
FROM s
