-- Clean values equal to their fallback; event totals are taken before the key filter.
WITH ce AS (SELECT * FROM clean_events), de AS (SELECT CAST(count(*) AS BIGINT) AS n FROM deduped_events)
SELECT 'clients' AS table_name, 'sector' AS column_name, 'fallback' AS check_name,
       CAST(count_if(sector = 'unknown') AS BIGINT) AS affected_rows, CAST(count(*) AS BIGINT) AS total_rows FROM clean_clients
UNION ALL SELECT 'clients', 'contract_tier', 'fallback', CAST(count_if(contract_tier = 'unknown') AS BIGINT), CAST(count(*) AS BIGINT) FROM clean_clients
UNION ALL SELECT 'events', 'type', 'fallback', CAST(count_if(type = 'unknown') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'events', 'status', 'fallback', CAST(count_if(status = 'unknown') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'events', 'currency', 'fallback', CAST(count_if(currency = 'XXX') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'events', 'error_code', 'fallback', CAST(count_if(error_code = 'UNKNOWN') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'events', 'origin_country', 'fallback', CAST(count_if(origin_country = 'XX') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'events', 'destination_country', 'fallback', CAST(count_if(destination_country = 'XX') AS BIGINT), (SELECT n FROM de) FROM ce
UNION ALL SELECT 'retries', 'retry_status', 'fallback', CAST(count_if(retry_status = 'unknown') AS BIGINT), CAST(count(*) AS BIGINT) FROM clean_retries
