-- Final per-minute bot activity of the stream: a row is left out of a minute that
-- ends at or before (greatest dt of strictly earlier arrivals) - 1 minute.
WITH m AS (SELECT *, max(dt) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS seen FROM page_creations),
k AS (SELECT *, to_timestamp(floor(epoch(dt) / 60) * 60) AS window_start FROM m),
c AS (SELECT window_start, count(*) FILTER (WHERE user_is_bot) AS bot_count,
             count(*) FILTER (WHERE NOT user_is_bot) AS human_count
      FROM k WHERE seen IS NULL OR window_start + INTERVAL 1 MINUTE > seen - INTERVAL 1 MINUTE GROUP BY 1)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, bot_count, human_count,
       (CASE WHEN bot_count + human_count > 0
             THEN ((20000 * bot_count + bot_count + human_count) // (2 * (bot_count + human_count)))::DOUBLE / 100
        END)::VARCHAR || '%' AS bot_activity_percentage
FROM c
