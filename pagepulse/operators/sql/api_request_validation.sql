-- Validated lookup requests with typed parameters and defaults.
WITH p AS (
  SELECT *,
    CASE WHEN limit_param IS NULL THEN 100
         WHEN regexp_full_match(limit_param, '-?[0-9]+') AND TRY_CAST(limit_param AS BIGINT) BETWEEN 1 AND 1000
         THEN CAST(limit_param AS INTEGER) END AS lim,
    CASE WHEN hours_param IS NULL THEN 6
         WHEN regexp_full_match(hours_param, '-?[0-9]+') AND TRY_CAST(hours_param AS BIGINT) BETWEEN 1 AND 168
         THEN CAST(hours_param AS INTEGER) END AS hrs,
    CASE WHEN min_pages_param IS NULL THEN 5
         WHEN regexp_full_match(min_pages_param, '-?[0-9]+') AND TRY_CAST(min_pages_param AS BIGINT) >= 1
         THEN CAST(min_pages_param AS INTEGER) END AS mp,
    CASE WHEN regexp_full_match(path_value, '([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})')
           OR regexp_full_match(path_value, '\{([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}')
           OR regexp_full_match(path_value, 'urn:uuid:([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})')
         THEN lower(regexp_replace(replace(path_value, 'urn:uuid:', ''), '[{}-]', '', 'g')) END AS hex,
    CASE WHEN regexp_full_match(from_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(from_param, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN from_param ELSE from_param || '+00:00' END AS TIMESTAMPTZ) END AS f,
    CASE WHEN regexp_full_match(to_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(to_param, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN to_param ELSE to_param || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM api_requests),
q AS (
  SELECT request_id, endpoint,
    CASE endpoint
      WHEN '/api/users/{user_id}/pages' THEN lim IS NULL
      WHEN '/api/pages/{page_id}' THEN hex IS NULL
      WHEN '/api/domains/{domain}/pages' THEN lim IS NULL OR (from_param IS NOT NULL AND f IS NULL) OR (to_param IS NOT NULL AND t IS NULL)
      WHEN '/api/reports/hourly' THEN hrs IS NULL OR domain_param IS NULL
      WHEN '/api/analytics/editor-patterns' THEN mp IS NULL
      ELSE false END AS bad,
    CASE WHEN endpoint = '/api/users/{user_id}/pages' THEN path_value END AS user_name,
    CASE WHEN endpoint = '/api/pages/{page_id}' AND hex IS NOT NULL
         THEN substr(hex, 1, 8) || '-' || substr(hex, 9, 4) || '-' || substr(hex, 13, 4) || '-' || substr(hex, 17, 4) || '-' || substr(hex, 21, 12) END AS page_id,
    CASE WHEN endpoint = '/api/domains/{domain}/pages' THEN path_value
         WHEN endpoint = '/api/reports/hourly' THEN domain_param END AS domain,
    CASE WHEN endpoint = '/api/domains/{domain}/pages' THEN CASE WHEN from_param IS NULL THEN requested_at - INTERVAL 24 HOUR ELSE f END END AS from_ts,
    CASE WHEN endpoint = '/api/domains/{domain}/pages' THEN CASE WHEN to_param IS NULL THEN requested_at ELSE t END END AS to_ts,
    CASE WHEN endpoint IN ('/api/users/{user_id}/pages', '/api/domains/{domain}/pages') THEN lim END AS row_limit,
    CASE WHEN endpoint = '/api/reports/hourly' THEN hrs END AS hours,
    CASE WHEN endpoint = '/api/analytics/editor-patterns' THEN mp END AS min_pages
  FROM p)
SELECT request_id, endpoint,
       CASE WHEN bad THEN 'invalid' WHEN endpoint = '/api/domains/{domain}/pages' AND from_ts >= to_ts THEN 'bad_range' ELSE 'ok' END AS outcome,
       user_name, page_id, domain, from_ts, to_ts, row_limit, hours, min_pages
FROM q
