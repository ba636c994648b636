-- Failed events per corridor and error code, against the corridor's events and the code's overall rate.
WITH c AS (SELECT origin_country, destination_country, count(*) AS n FROM clean_events GROUP BY 1, 2),
o AS (SELECT error_code, count(*) AS n FROM clean_events WHERE status = 'failed' GROUP BY 1),
f AS (SELECT origin_country, destination_country, error_code, count(*) AS n FROM clean_events WHERE status = 'failed' GROUP BY 1, 2, 3)
SELECT f.origin_country, f.destination_country, f.error_code, CAST(f.n AS BIGINT) AS failed_events, CAST(c.n AS BIGINT) AS corridor_events,
    round(CAST(f.n AS DOUBLE) * 100 / c.n * 100) / 100 AS corridor_rate,
    round(CAST(o.n AS DOUBLE) * 100 / (SELECT count(*) FROM clean_events) * 100) / 100 AS overall_rate
FROM f JOIN c USING (origin_country, destination_country) JOIN o USING (error_code)
