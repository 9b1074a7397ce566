-- Page-details requests: the stored page whose lower-cased id equals the canonical id.
WITH v AS (SELECT * FROM {{api_request_validation}} WHERE outcome = 'ok' AND endpoint = '/api/pages/{page_id}'),
s AS {{pages_by_id_table}},
r AS (SELECT v.request_id, s.*, row_number() OVER (PARTITION BY v.request_id ORDER BY s.page_id DESC) AS rn
      FROM v JOIN s ON lower(s.page_id) = v.page_id)
SELECT request_id, page_id, page_title, domain, user_name, user_is_bot, dt FROM r WHERE rn = 1
