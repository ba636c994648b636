-- Raw rows removed by keeping one row per raw key; null keys form one group.
SELECT 'clients' AS table_name, 'client_id' AS column_name, 'duplicate_key' AS check_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT client_id FROM nt_clients)) AS BIGINT) AS affected_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM nt_clients
UNION ALL
SELECT 'events', 'event_id', 'duplicate_key',
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM nt_events)) AS BIGINT), CAST(count(*) AS BIGINT)
FROM nt_events
UNION ALL
SELECT 'retries', 'retry_id', 'duplicate_key',
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT retry_id FROM nt_retries)) AS BIGINT), CAST(count(*) AS BIGINT)
FROM nt_retries
