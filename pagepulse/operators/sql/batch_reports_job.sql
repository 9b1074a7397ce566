-- Rows written by the batch job: the hourly report and the editor profiles of the store.
SELECT 'hourly_activity' AS table_name, count(*) AS rows FROM {{hourly_report_batch}}
UNION ALL
SELECT 'editor_behavior_patterns', count(*) FROM {{editor_profile_batch}}
