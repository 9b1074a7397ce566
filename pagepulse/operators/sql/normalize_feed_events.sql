-- Feed message payloads as flat typed page events, canary messages skipped.
WITH p AS {{sse_message_payloads}},
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j FROM p),
c AS (SELECT *, CASE WHEN json_type(j, '$.dt') = 'VARCHAR'
                      AND regexp_full_match(j->>'$.dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                     THEN TRY_CAST(j->>'$.dt' AS TIMESTAMPTZ) END AS t
      FROM j)
SELECT frame_id,
       CASE WHEN json_type(j, '$.page_title') = 'VARCHAR' THEN j->>'$.page_title' END AS page_title,
       j->>'$.meta.id' AS page_id, j->>'$.performer.user_text' AS user_name,
       CASE WHEN json_type(j, '$.performer.user_is_bot') = 'BOOLEAN' THEN (j->>'$.performer.user_is_bot')::BOOLEAN END AS user_is_bot,
       CASE WHEN json_type(j, '$.performer.user_edit_count') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(j->>'$.performer.user_edit_count' AS INTEGER) END AS user_edit_count,
       j->>'$.meta.domain' AS domain, t AS dt
FROM c
WHERE j IS NOT NULL
  AND coalesce(json_type(j, '$.meta.id'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.meta.domain'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.performer.user_text'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.dt'), 'NULL') <> 'NULL'
  AND t IS NOT NULL AND j->>'$.meta.domain' <> 'canary'
