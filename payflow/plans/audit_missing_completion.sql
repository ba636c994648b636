-- Raw events without a completion time whose raw status is not exactly processing or created.
SELECT 'events' AS table_name, 'completed_at' AS column_name, 'missing_completion' AS check_name,
       CAST(count_if(completed_at_ts IS NULL AND NOT coalesce(status IN ('processing', 'created'), false)) AS BIGINT) AS affected_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM parsed_events
