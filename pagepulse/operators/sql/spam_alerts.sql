-- Title alerts and suspicious-author alerts in one feed.
SELECT severity, user_name, domain, page_title, dt, NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end,
       NULL::BIGINT AS pages
FROM (SELECT * FROM {{title_length_alerts}} UNION ALL SELECT * FROM {{title_pattern_alerts}})
UNION ALL
SELECT severity, user_name, NULL, NULL, NULL, window_start, window_end, total_pages_created FROM {{suspicious_user_alerts}}
