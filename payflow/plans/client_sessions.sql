-- Runs of a client's events separated by gaps of at most 30 minutes.
WITH o AS (
    SELECT *, lag(created_at) OVER (PARTITION BY client_id ORDER BY created_at) AS prev FROM clean_events
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY client_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid
    FROM o
)
SELECT client_id, min(created_at) AS session_start, max(created_at) AS session_end, CAST(count(*) AS BIGINT) AS events,
    coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume, CAST(count_if(status = 'failed') AS BIGINT) AS failed_events
FROM s GROUP BY client_id, sid
