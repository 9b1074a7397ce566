-- Topic records decoded into page events; unparsable or incomplete records left out.
WITH r AS (SELECT *, try(decode(record_value)) AS txt FROM topic_records),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM r),
c AS (SELECT *, CASE WHEN json_type(j, '$.dt') = 'VARCHAR'
                      AND regexp_full_match(j->>'$.dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                     THEN TRY_CAST(j->>'$.dt' AS TIMESTAMPTZ) END AS t
      FROM j)
SELECT partition_id, record_offset,
       CASE WHEN json_type(j, '$.page_title') = 'VARCHAR' THEN j->>'$.page_title' END AS page_title,
       j->>'$.page_id' AS page_id, j->>'$.user_name' AS user_name,
       CASE WHEN json_type(j, '$.user_is_bot') = 'BOOLEAN' THEN (j->>'$.user_is_bot')::BOOLEAN END AS user_is_bot,
       CASE WHEN json_type(j, '$.user_edit_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.user_edit_count' AS INTEGER) END AS user_edit_count,
       j->>'$.domain' AS domain, t AS dt
FROM c
WHERE j IS NOT NULL
  AND coalesce(json_type(j, '$.page_id'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.user_name'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.domain'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.dt'), 'NULL') <> 'NULL'
  AND t IS NOT NULL
