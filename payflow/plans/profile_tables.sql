-- Shape of each table raw and clean: rows, column count and column names.
SELECT 'raw' AS stage, 'clients' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 6 AS column_count,
       ['client_id', 'client_name', 'sector', 'contract_tier', 'sign_up_date', 'notes'] AS column_names FROM client_accounts
UNION ALL SELECT 'clean', 'clients', CAST(count(*) AS BIGINT), 6, ['client_id', 'client_name', 'sector', 'contract_tier', 'sign_up_date', 'notes'] FROM clean_clients
UNION ALL SELECT 'raw', 'events', CAST(count(*) AS BIGINT), 12, ['event_id', 'client_id', 'type', 'amount', 'currency', 'status', 'error_code', 'origin_country', 'destination_country', 'created_at', 'completed_at', 'ingested_at'] FROM payment_events
UNION ALL SELECT 'clean', 'events', CAST(count(*) AS BIGINT), 12, ['event_id', 'client_id', 'type', 'amount', 'currency', 'status', 'error_code', 'origin_country', 'destination_country', 'created_at', 'completed_at', 'ingested_at'] FROM clean_events
UNION ALL SELECT 'raw', 'retries', CAST(count(*) AS BIGINT), 6, ['retry_id', 'original_event_id', 'retry_attempt', 'retry_status', 'retry_time', 'ingested_at'] FROM retry_logs
UNION ALL SELECT 'clean', 'retries', CAST(count(*) AS BIGINT), 6, ['retry_id', 'original_event_id', 'retry_attempt', 'retry_status', 'retry_time', 'ingested_at'] FROM clean_retries
