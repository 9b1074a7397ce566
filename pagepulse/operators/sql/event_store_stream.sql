-- Final row counts of the page tables kept from the topic, and of its rejects.
WITH d AS (SELECT t.*, r.log_time FROM {{decode_topic_events}} t
           JOIN topic_records r USING (partition_id, record_offset))
SELECT 'page_events' AS table_name, count(*) AS rows FROM (SELECT DISTINCT user_name, dt FROM d)
UNION ALL SELECT 'pages_by_id', count(*) FROM (SELECT DISTINCT page_id FROM d)
UNION ALL SELECT 'pages_by_domain', count(*) FROM (SELECT DISTINCT domain, dt, page_id FROM d)
UNION ALL SELECT 'rejects', count(*) FROM (SELECT DISTINCT partition_id, record_offset FROM {{topic_rejects}})
