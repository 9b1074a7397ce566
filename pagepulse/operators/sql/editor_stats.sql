-- Per author with at least five pages: pages, mean gap, distinct domains, hours of day.
WITH g AS (SELECT user_name, domain, dt,
                  floor(epoch(dt))::BIGINT - floor(epoch(lag(dt) OVER (PARTITION BY user_name ORDER BY dt, page_id)))::BIGINT AS gap
           FROM page_creations WHERE user_name IS NOT NULL)
SELECT user_name, count(*) AS total_pages, avg(gap) AS avg_gap_seconds, count(DISTINCT domain) AS unique_domains,
       list_sort(list_distinct(list(hour(dt)::INTEGER))) AS activity_hours
FROM g GROUP BY user_name HAVING count(*) >= 5
