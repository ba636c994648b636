-- Events, volume, clients, completions and failure rate per origin and destination country.
SELECT origin_country, destination_country, CAST(count(*) AS BIGINT) AS events,
    coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_volume, CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
    CAST(count_if(status = 'completed') AS BIGINT) AS completed_events,
    round(CAST(count_if(status = 'failed') AS DOUBLE) * 100 / count(*) * 100) / 100 AS fail_rate
FROM clean_events GROUP BY 1, 2
