-- Violations of each report invariant (0 everywhere for correct reports).
WITH s AS (SELECT * FROM {{client_summary}}),
h AS (SELECT * FROM {{event_time_series}}),
per_client AS (SELECT client_id, count(*) AS n FROM s GROUP BY client_id)
SELECT 'client_rows' AS check_name,
    CAST((SELECT count(*) FROM clean_clients c LEFT JOIN per_client p ON c.client_id IS NOT DISTINCT FROM p.client_id
          WHERE coalesce(p.n, 0) <> 1) AS BIGINT) AS violations
UNION ALL SELECT 'status_counts', CAST((SELECT count(*) FROM s WHERE completed_events + failed_events + processing_events + created_events > total_events) AS BIGINT)
UNION ALL SELECT 'retry_outcomes', CAST((SELECT count(*) FROM s WHERE successful_retries + failed_retries > total_retries) AS BIGINT)
UNION ALL SELECT 'percent_range', CAST(
    (SELECT count(*) FROM s WHERE pay_in_ratio NOT BETWEEN 0 AND 100 OR pay_out_ratio NOT BETWEEN 0 AND 100
        OR fail_rate NOT BETWEEN 0 AND 100 OR retry_rate NOT BETWEEN 0 AND 100)
  + (SELECT count(*) FROM h WHERE failure_rate NOT BETWEEN 0 AND 100 OR pay_in_ratio NOT BETWEEN 0 AND 100
        OR retry_rate NOT BETWEEN 0 AND 100) AS BIGINT)
UNION ALL SELECT 'retry_rate_null', CAST((SELECT count(*) FROM s WHERE (retry_rate IS NULL) <> (total_events = 0)) AS BIGINT)
UNION ALL SELECT 'hour_retried', CAST((SELECT count(*) FROM h WHERE events_with_retries > total_events) AS BIGINT)
UNION ALL SELECT 'hourly_total', CAST(CASE WHEN (SELECT coalesce(sum(total_events), 0) FROM h) <> (SELECT count(*) FROM clean_events) THEN 1 ELSE 0 END AS BIGINT)
UNION ALL SELECT 'client_total', CAST(CASE WHEN (SELECT coalesce(sum(total_events), 0) FROM s)
    <> (SELECT count(*) FROM clean_events e WHERE e.client_id IN (SELECT client_id FROM clean_clients)) THEN 1 ELSE 0 END AS BIGINT)
