-- Row-window occurrences each streaming query's watermark leaves out, per event hour.
WITH m AS (SELECT *, max(dt) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                                   EXCLUDE GROUP) AS seen FROM page_creations),
spec AS (SELECT * FROM (VALUES ('bot_activity_metrics', 60, 60, 60, false),
                               ('bot_floods', 600, 60, 600, true),
                               ('keyword_bursts', 600, 600, 600, false),
                               ('activity_spikes', 300, 300, 3600, false),
                               ('suspicious_users', 300, 60, 120, false),
                               ('language_activity', 60, 60, 120, false)) AS t(query, size, slide, delay, bots_only)),
occ AS (SELECT spec.query, m.dt,
               floor(epoch(m.dt) / spec.slide)::BIGINT * spec.slide - k.range * spec.slide + spec.size AS wend,
               m.seen, spec.delay
        FROM m JOIN spec ON (NOT spec.bots_only OR m.user_is_bot)
        CROSS JOIN range(0, 10) AS k
        WHERE k.range < spec.size // spec.slide)
SELECT query, date_trunc('hour', dt) AS hour, count(*) AS occurrences,
       count(*) FILTER (WHERE seen IS NOT NULL AND to_timestamp(wend) <= seen - delay * INTERVAL 1 SECOND) AS dropped
FROM occ GROUP BY 1, 2
