-- Low and medium title alerts for every arriving event.
SELECT * FROM {{title_length_alerts}} UNION ALL SELECT * FROM {{title_pattern_alerts}}
