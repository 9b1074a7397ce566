-- Editor profiles: statistics of authors with at least five pages and their main domain.
WITH g AS (SELECT user_name, domain, dt,
                  floor(epoch(dt))::BIGINT - floor(epoch(lag(dt) OVER (PARTITION BY user_name ORDER BY dt, page_id)))::BIGINT AS gap
           FROM page_creations WHERE user_name IS NOT NULL),
s AS (SELECT user_name, count(*) AS total_pages, avg(gap) AS avg_gap_seconds, count(DISTINCT domain) AS unique_domains,
             list_sort(list_distinct(list(hour(dt)::INTEGER))) AS activity_hours
      FROM g GROUP BY user_name HAVING count(*) >= 5),
c AS (SELECT user_name, domain, count(*) AS n FROM page_creations WHERE user_name IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY n DESC, domain IS NULL, domain) AS rn FROM c)
SELECT s.*, k.domain AS specialization FROM s JOIN k ON s.user_name = k.user_name AND k.rn = 1
