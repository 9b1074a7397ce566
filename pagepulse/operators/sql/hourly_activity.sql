-- The hourly report, as_of 2026-02-15 12:30.
WITH r AS (SELECT *, date_trunc('hour', dt) AS hour FROM page_creations
           WHERE user_name IS NOT NULL AND dt >= TIMESTAMPTZ '2026-02-15 06:00:00+00'
             AND dt < TIMESTAMPTZ '2026-02-15 12:00:00+00'),
g AS (SELECT hour, domain, count(*) AS pages_created, count(DISTINCT user_name) AS unique_authors,
             count(*) FILTER (WHERE user_is_bot) AS b, greatest(count(*) FILTER (WHERE NOT user_is_bot), 1) AS d
      FROM r GROUP BY hour, domain),
a AS (SELECT hour, domain, user_name, user_is_bot, count(*) AS pages FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY hour, domain ORDER BY pages DESC, user_name,
                 CASE WHEN user_is_bot = false THEN 0 WHEN user_is_bot THEN 1 ELSE 2 END) AS rn FROM a),
t AS (SELECT hour, domain,
             list({'name': user_name, 'pages': pages, 'is_bot': user_is_bot} ORDER BY rn) FILTER (WHERE rn <= 10) AS top_authors
      FROM k GROUP BY hour, domain)
SELECT g.hour, g.domain, pages_created, unique_authors, ((200 * b + d) // (2 * d))::DOUBLE / 100 AS bot_human_ratio,
       t.top_authors
FROM g JOIN t ON g.hour = t.hour AND g.domain IS NOT DISTINCT FROM t.domain
