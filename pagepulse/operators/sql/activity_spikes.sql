-- Hour windows every 5 minutes whose largest bucket is at least 3 times the mean bucket.
WITH b AS (
  SELECT floor(epoch(dt) / 300)::BIGINT * 300 AS bs, domain, count(*) AS n,
         list(page_title ORDER BY dt, page_id NULLS LAST, page_title NULLS LAST)[1:2] AS sample_pages
  FROM page_creations GROUP BY 1, 2),
h AS (SELECT b.*, b.bs - k.range * 300 AS hs FROM b CROSS JOIN range(0, 12) AS k),
g AS (SELECT hs, domain, max(n) AS mx, sum(n) AS total, count(*) AS buckets, arg_max(sample_pages, bs) AS sample_pages
      FROM h GROUP BY hs, domain)
SELECT to_timestamp(hs) AS window_start, to_timestamp(hs + 3600) AS window_end, 'activity_spike' AS alert_type,
       domain, mx AS pages_last_5min, ((200 * total + buckets) // (2 * buckets))::DOUBLE / 100 AS avg_pages_per_5min,
       mx / (total::DOUBLE / buckets) AS spike_ratio, sample_pages
FROM g WHERE mx / (total::DOUBLE / buckets) >= 3.0
