-- Events, volume and failures by UTC ISO weekday (1 = Monday) and hour of day.
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour_of_day,
    CAST(count(*) AS BIGINT) AS events, coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume,
    CAST(count_if(status = 'failed') AS BIGINT) AS failed_events,
    round(CAST(count_if(status = 'failed') AS DOUBLE) * 100 / count(*) * 100) / 100 AS fail_rate
FROM clean_events GROUP BY 1, 2
