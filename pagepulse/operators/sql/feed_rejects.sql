-- Feed message payloads that cannot become page events, with the first reason that applies.
WITH p AS {{sse_message_payloads}},
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j FROM p),
c AS (SELECT frame_id, payload,
             CASE WHEN j IS NULL THEN 'invalid_json'
                  WHEN coalesce(json_type(j, '$.meta.id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.meta.domain'), 'NULL') = 'NULL'
                    OR coalesce(json_type(j, '$.performer.user_text'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.dt'), 'NULL') = 'NULL' THEN 'missing_field'
                  WHEN json_type(j, '$.dt') <> 'VARCHAR'
                    OR NOT regexp_full_match(j->>'$.dt', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                    OR TRY_CAST(j->>'$.dt' AS TIMESTAMPTZ) IS NULL THEN 'bad_time' END AS reason
      FROM j)
SELECT * FROM c WHERE reason IS NOT NULL
