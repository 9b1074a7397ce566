-- Hourly-report requests: the domain's rows for the requested past complete hours.
WITH v AS (SELECT q.*, a.requested_at FROM {{api_request_validation}} q JOIN api_requests a USING (request_id)
           WHERE q.outcome = 'ok' AND q.endpoint = '/api/reports/hourly'),
s AS {{hourly_activity_backfill}}
SELECT v.request_id, s.hour, s.domain, s.pages_created, s.unique_authors, s.bot_human_ratio,
       coalesce(s.top_authors, []) AS top_authors
FROM v JOIN s ON s.domain = v.domain
 AND s.hour < date_trunc('hour', v.requested_at)
 AND s.hour >= date_trunc('hour', v.requested_at) - v.hours * INTERVAL 1 HOUR
