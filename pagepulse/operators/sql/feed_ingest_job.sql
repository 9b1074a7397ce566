-- Frames per ingestion outcome.
WITH p AS {{sse_message_payloads}},
e AS {{normalize_feed_events}},
r AS {{feed_rejects}},
o AS (SELECT 'event' AS outcome, count(*) AS frames FROM e
      UNION ALL SELECT 'rejected', count(*) FROM r
      UNION ALL SELECT 'canary', (SELECT count(*) FROM p) - (SELECT count(*) FROM e) - (SELECT count(*) FROM r)
      UNION ALL SELECT 'not_message', (SELECT count(*) FROM feed_frames) - (SELECT count(*) FROM p))
SELECT * FROM o
