-- Pages, exact distinct authors and bot-to-human page ratio per hour and domain, as_of 2026-02-15 12:30.
WITH r AS (SELECT *, date_trunc('hour', dt) AS hour FROM page_creations
           WHERE user_name IS NOT NULL AND dt >= TIMESTAMPTZ '2026-02-15 06:00:00+00'
             AND dt < TIMESTAMPTZ '2026-02-15 12:00:00+00'),
g AS (SELECT hour, domain, count(*) AS pages_created, count(DISTINCT user_name) AS unique_authors,
             count(*) FILTER (WHERE user_is_bot) AS b, greatest(count(*) FILTER (WHERE NOT user_is_bot), 1) AS d
      FROM r GROUP BY hour, domain)
SELECT hour, domain, pages_created, unique_authors, ((200 * b + d) // (2 * d))::DOUBLE / 100 AS bot_human_ratio FROM g
