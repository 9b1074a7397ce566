-- Data payloads of message frames: data line values joined by a newline.
WITH l AS (
  SELECT frame_id,
         list_transform(list_filter(string_split(frame, chr(10)), lambda x: NOT starts_with(x, ':')),
           lambda x: {'name': CASE WHEN strpos(x, ':') = 0 THEN x ELSE substr(x, 1, strpos(x, ':') - 1) END,
                 'value': CASE WHEN strpos(x, ':') = 0 THEN ''
                               WHEN substr(x, strpos(x, ':') + 1, 1) = ' ' THEN substr(x, strpos(x, ':') + 2)
                               ELSE substr(x, strpos(x, ':') + 1) END}) AS f
  FROM feed_frames),
t AS (SELECT frame_id,
             coalesce(list_transform(list_filter(f, lambda x: x.name = 'event'), lambda x: x.value)[-1], 'message') AS typ,
             list_transform(list_filter(f, lambda x: x.name = 'data'), lambda x: x.value) AS d
      FROM l)
SELECT frame_id, array_to_string(d, chr(10)) AS payload FROM t WHERE typ = 'message' AND len(d) > 0
