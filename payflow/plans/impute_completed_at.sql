-- Completion times of finished events filled from the type's mean delay (nearest microsecond).
WITH means AS (
    SELECT type, CAST(round(CAST(sum(epoch_us(completed_at) - epoch_us(created_at)) AS DECIMAL(38, 6))
                            / count(epoch_us(completed_at) - epoch_us(created_at))) AS BIGINT) AS mean_us
    FROM clean_events GROUP BY type
)
SELECT e.event_id, e.type, e.status, e.created_at,
       CASE WHEN e.status NOT IN ('processing', 'created') AND e.completed_at IS NULL AND m.mean_us IS NOT NULL
            THEN make_timestamp(epoch_us(e.created_at) + m.mean_us) ELSE e.completed_at END AS completed_at,
       coalesce(e.status NOT IN ('processing', 'created') AND e.completed_at IS NULL AND m.mean_us IS NOT NULL, false) AS imputed
FROM clean_events e LEFT JOIN means m ON e.type = m.type
