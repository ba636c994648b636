-- Running events and volume through each day of the hourly report, hour by hour.
SELECT timestamp, transaction_date,
    CAST(sum(total_events) OVER (PARTITION BY transaction_date ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_events,
    sum(coalesce(total_volume, 0)) OVER (PARTITION BY transaction_date ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS running_volume
FROM {{event_time_series}}
