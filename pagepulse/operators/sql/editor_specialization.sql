-- Each author's most frequent domain; ties to the smallest, NULL loses ties.
WITH c AS (SELECT user_name, domain, count(*) AS n FROM page_creations WHERE user_name IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY n DESC, domain IS NULL, domain) AS rn FROM c)
SELECT user_name, domain AS specialization FROM k WHERE rn = 1
