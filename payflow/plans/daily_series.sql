-- The hourly report's measures per UTC day, from event and retry rows.
WITH retried AS (SELECT DISTINCT original_event_id FROM clean_retries),
ev AS (
    SELECT e.*, r.original_event_id IS NOT NULL AS has_retry
    FROM clean_events e LEFT JOIN retried r ON e.event_id = r.original_event_id
),
d AS (
    SELECT CAST(created_at AS DATE) AS transaction_date,
        CAST(count(*) AS BIGINT) AS total_events,
        CAST(sum(amount) AS DOUBLE) AS total_volume,
        CAST(sum(CASE WHEN type = 'pay_in' THEN amount ELSE 0 END) AS DOUBLE) AS pay_in_volume,
        CAST(sum(CASE WHEN type = 'pay_out' THEN amount ELSE 0 END) AS DOUBLE) AS pay_out_volume,
        CAST(count_if(type = 'pay_in') AS BIGINT) AS pay_in_count,
        CAST(count_if(type = 'pay_out') AS BIGINT) AS pay_out_count,
        round(CAST(count_if(status = 'failed') AS DOUBLE) * 100 / count(*) * 100) / 100 AS failure_rate,
        round(CAST(count_if(type = 'pay_in') AS DOUBLE) * 100 / count(*) * 100) / 100 AS pay_in_ratio,
        CAST(count_if(status = 'completed') AS BIGINT) AS completed_count,
        CAST(count_if(status = 'failed') AS BIGINT) AS failed_count,
        CAST(count_if(status = 'processing') AS BIGINT) AS processing_count,
        CAST(count_if(has_retry) AS BIGINT) AS events_with_retries
    FROM ev GROUP BY 1
),
r AS (
    SELECT CAST(retry_time AS DATE) AS transaction_date, CAST(count(*) AS BIGINT) AS total_retries,
        CAST(count_if(retry_status = 'success') AS BIGINT) AS successful_retries
    FROM clean_retries GROUP BY 1
)
SELECT d.*, coalesce(r.total_retries, 0) AS total_retries, coalesce(r.successful_retries, 0) AS successful_retries,
    round(CAST(d.events_with_retries AS DOUBLE) * 100 / d.total_events * 100) / 100 AS retry_rate
FROM d LEFT JOIN r ON d.transaction_date = r.transaction_date
