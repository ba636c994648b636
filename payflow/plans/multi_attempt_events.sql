-- Events retried at least twice: retry count, latest retry time and its outcome (ties: larger retry_id).
SELECT original_event_id, CAST(count(*) AS BIGINT) AS retries, max(retry_time) AS last_retry_time,
    arg_max(retry_status, (retry_time, retry_id)) AS last_status
FROM clean_retries GROUP BY 1 HAVING count(*) >= 2
