-- Share of retried events with a successful retry, per client id and type.
WITH pe AS (SELECT original_event_id, count_if(retry_status = 'success') AS s FROM clean_retries GROUP BY 1)
SELECT e.client_id, e.type, CAST(count(*) AS BIGINT) AS retried_events, CAST(count_if(pe.s > 0) AS BIGINT) AS recovered_events,
    round(CAST(count_if(pe.s > 0) AS DOUBLE) * 100 / count(*) * 100) / 100 AS recovery_rate
FROM clean_events e JOIN pe ON e.event_id = pe.original_event_id
GROUP BY 1, 2
