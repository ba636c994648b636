-- Events, volume and failure rate per UTC hour of day and event type.
SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, type, CAST(count(*) AS BIGINT) AS events,
    coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume, CAST(count_if(status = 'failed') AS BIGINT) AS failed_events,
    round(CAST(count_if(status = 'failed') AS DOUBLE) * 100 / count(*) * 100) / 100 AS fail_rate
FROM clean_events GROUP BY 1, 2
