-- Count of each status within each event type and its share of the type.
SELECT type, status, CAST(count(*) AS BIGINT) AS events,
    round(CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY type) * 100) / 100 AS share
FROM clean_events GROUP BY 1, 2
