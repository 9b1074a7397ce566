-- Domain-list requests, each answered at its own request time.
WITH v AS (SELECT a.request_id, date_trunc('hour', a.requested_at) AS h
           FROM {{api_request_validation}} q JOIN api_requests a USING (request_id)
           WHERE q.outcome = 'ok' AND q.endpoint = '/api/domains'),
t AS {{language_trend}},
pick AS (SELECT v.request_id,
                CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.window_start = v.h - INTERVAL 1 HOUR) THEN v.h - INTERVAL 1 HOUR
                     WHEN EXISTS (SELECT 1 FROM t WHERE t.window_start = v.h) THEN v.h END AS ws
         FROM v)
SELECT pick.request_id, t.window_start, t.domain, t.new_page_count, t.unique_authors, t.average_title_length, t.trend
FROM pick JOIN t ON t.window_start = pick.ws
