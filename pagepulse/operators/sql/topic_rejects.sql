-- Topic records that cannot be decoded, with the first reason that applies.
WITH r AS (SELECT *, try(decode(record_value)) AS txt FROM topic_records),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM r),
c AS (SELECT partition_id, record_offset, log_time,
             CASE WHEN j IS NULL THEN 'invalid_json'
                  WHEN coalesce(json_type(j, '$.page_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.user_name'), 'NULL') = 'NULL'
                    OR coalesce(json_type(j, '$.domain'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.dt'), 'NULL') = 'NULL' THEN 'missing_field'
                  WHEN json_type(j, '$.dt') <> 'VARCHAR'
                    OR NOT regexp_full_match(j->>'$.dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                    OR TRY_CAST(j->>'$.dt' AS TIMESTAMPTZ) IS NULL THEN 'bad_time' END AS reason
      FROM j)
SELECT * FROM c WHERE reason IS NOT NULL
