-- Per creation day: events, late arrivals (over an hour), largest and mean landing lag.
SELECT CAST(created_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(epoch_us(ingested_at) - epoch_us(created_at) > 3600000000) AS BIGINT) AS late_events,
       max(epoch_us(ingested_at) - epoch_us(created_at)) / 3600000000.0 AS max_lag_hours,
       CAST(sum(epoch_us(ingested_at) - epoch_us(created_at)) AS DOUBLE) / count(*) / 1000000.0 AS avg_lag_seconds
FROM clean_events
GROUP BY 1
