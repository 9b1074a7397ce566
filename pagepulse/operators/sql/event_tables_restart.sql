-- Row counts of the three page tables over all events.
SELECT 'page_events' AS table_name, count(*) AS rows FROM {{page_events_table}}
UNION ALL SELECT 'pages_by_id', count(*) FROM {{pages_by_id_table}}
UNION ALL SELECT 'pages_by_domain', count(*) FROM {{pages_by_domain_table}}
