-- One-row dashboard over the clean layer.
WITH pe AS (
    SELECT original_event_id, count(*) AS n, count_if(retry_status = 'success') AS s FROM clean_retries GROUP BY 1
),
ev AS (
    SELECT e.*, coalesce(pe.n, 0) AS retries, coalesce(pe.s, 0) AS successes
    FROM clean_events e LEFT JOIN pe ON e.event_id = pe.original_event_id
),
k AS (
    SELECT count(*) AS total_events, count_if(status = 'failed') AS failed, count_if(retries > 0) AS retried,
           sum(retries) AS matched, sum(successes) AS matched_success,
           count_if(status = 'completed' AND retries = 0) AS first_try
    FROM ev
)
SELECT CAST(total_events AS BIGINT) AS total_events,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_clients c WHERE c.client_id IN (SELECT client_id FROM clean_events)) AS active_clients,
    round(CAST(failed AS DOUBLE) * 100 / nullif(total_events, 0) * 100) / 100 AS fail_rate,
    round(CAST(retried AS DOUBLE) * 100 / nullif(total_events, 0) * 100) / 100 AS retried_share,
    round(CAST(matched_success AS DOUBLE) * 100 / nullif(matched, 0) * 100) / 100 AS retry_success_rate,
    round(CAST(first_try AS DOUBLE) * 100 / nullif(total_events, 0) * 100) / 100 AS first_try_success_share
FROM k
