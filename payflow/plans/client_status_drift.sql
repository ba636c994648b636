-- Weekly status mix per client, and half the absolute change of all shares since its last active week.
WITH w AS (
    SELECT client_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS n,
        count_if(status = 'completed') AS c, count_if(status = 'failed') AS f, count_if(status = 'processing') AS p,
        count_if(status = 'created') AS o, count_if(status = 'unknown') AS u
    FROM clean_events GROUP BY 1, 2
),
l AS (
    SELECT *, lag(n) OVER k AS ln,
        round(50.0 * (abs(c / n - lag(c / n) OVER k) + abs(f / n - lag(f / n) OVER k) + abs(p / n - lag(p / n) OVER k)
                      + abs(o / n - lag(o / n) OVER k) + abs(u / n - lag(u / n) OVER k)), 6) AS drift
    FROM w WINDOW k AS (PARTITION BY client_id ORDER BY week_start)
)
SELECT client_id, week_start, CAST(n AS BIGINT) AS events,
    round(CAST(c AS DOUBLE) * 100 / n * 100) / 100 AS completed_share, round(CAST(f AS DOUBLE) * 100 / n * 100) / 100 AS failed_share,
    round(CAST(p AS DOUBLE) * 100 / n * 100) / 100 AS processing_share, round(CAST(o AS DOUBLE) * 100 / n * 100) / 100 AS created_share,
    round(CAST(u AS DOUBLE) * 100 / n * 100) / 100 AS unknown_share, drift, coalesce(drift >= 25 AND n >= 20 AND ln >= 20, false) AS sharp_change
FROM l
