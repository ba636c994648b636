-- Volume, failure and retry rate per sector from pooled counts over clean clients and their events.
WITH retried AS (SELECT DISTINCT original_event_id FROM clean_retries),
pc AS (
    SELECT e.client_id, count(*) AS n, sum(e.amount) AS volume, count_if(e.status = 'failed') AS failed,
           count_if(r.original_event_id IS NOT NULL) AS retried
    FROM clean_events e LEFT JOIN retried r ON e.event_id = r.original_event_id
    GROUP BY 1
)
SELECT c.sector, CAST(count(*) AS BIGINT) AS clients, CAST(count_if(pc.n > 0) AS BIGINT) AS active_clients,
    CAST(coalesce(sum(pc.n), 0) AS BIGINT) AS total_events,
    coalesce(CAST(sum(pc.volume) AS DOUBLE), 0) AS total_volume,
    round(CAST(sum(pc.failed) AS DOUBLE) * 100 / nullif(sum(pc.n), 0) * 100) / 100 AS fail_rate,
    round(CAST(sum(pc.retried) AS DOUBLE) * 100 / nullif(sum(pc.n), 0) * 100) / 100 AS retry_rate
FROM clean_clients c LEFT JOIN pc ON c.client_id = pc.client_id
GROUP BY 1
