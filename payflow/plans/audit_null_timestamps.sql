-- Missing or unparseable time values per table and time column, over all raw rows.
SELECT 'clients' AS table_name, 'sign_up_date' AS column_name, 'null_timestamp' AS check_name,
       CAST(count_if(sign_up_date_ts IS NULL) AS BIGINT) AS affected_rows, CAST(count(*) AS BIGINT) AS total_rows
FROM parsed_clients
UNION ALL
SELECT 'events', 'created_at', 'null_timestamp', CAST(count_if(created_at_ts IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM parsed_events
UNION ALL
SELECT 'events', 'completed_at', 'null_timestamp', CAST(count_if(completed_at_ts IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM parsed_events
UNION ALL
SELECT 'retries', 'retry_time', 'null_timestamp', CAST(count_if(retry_time_ts IS NULL) AS BIGINT), CAST(count(*) AS BIGINT) FROM parsed_retries
