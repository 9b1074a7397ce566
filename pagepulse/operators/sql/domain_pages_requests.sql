-- Pages-by-domain requests: newest pages with from <= dt <= to, up to the limit.
WITH v AS (SELECT * FROM {{api_request_validation}} WHERE outcome = 'ok' AND endpoint = '/api/domains/{domain}/pages'),
s AS {{pages_by_domain_table}},
r AS (SELECT v.request_id, v.row_limit, s.*,
             row_number() OVER (PARTITION BY v.request_id ORDER BY s.dt DESC, s.page_id) AS rnk
      FROM v JOIN s ON s.domain = v.domain AND s.dt >= v.from_ts AND s.dt <= v.to_ts)
SELECT request_id, rnk::INTEGER AS rank, page_id, page_title, user_name, user_is_bot, dt FROM r WHERE rnk <= row_limit
