-- Deduplicated rows charged to the first validation rule they fail, zero counts included.
SELECT 'events' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'missing_key' AS check_name,
       CAST(count_if(reject_reason = 'missing_key') AS BIGINT) AS affected_rows, CAST(count(*) AS BIGINT) AS total_rows
FROM validated_events
UNION ALL SELECT 'retries', NULL, 'missing_key', CAST(count_if(reject_reason = 'missing_key') AS BIGINT), CAST(count(*) AS BIGINT) FROM validated_retries
UNION ALL SELECT 'retries', NULL, 'bad_retry_id', CAST(count_if(reject_reason = 'bad_retry_id') AS BIGINT), CAST(count(*) AS BIGINT) FROM validated_retries
UNION ALL SELECT 'retries', NULL, 'bad_event_ref', CAST(count_if(reject_reason = 'bad_event_ref') AS BIGINT), CAST(count(*) AS BIGINT) FROM validated_retries
UNION ALL SELECT 'retries', NULL, 'bad_attempt', CAST(count_if(reject_reason = 'bad_attempt') AS BIGINT), CAST(count(*) AS BIGINT) FROM validated_retries
