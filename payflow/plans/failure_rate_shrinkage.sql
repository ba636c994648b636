-- Per-client failure rate shrunk toward the population with beta-binomial moments.
WITH p AS (
    SELECT client_id, CAST(count(*) AS BIGINT) AS events, CAST(count_if(status = 'failed') AS BIGINT) AS failed_events,
        CAST(count_if(status = 'failed') AS DOUBLE) / count(*) AS raw_rate
    FROM clean_events GROUP BY 1
), st AS (SELECT avg(raw_rate) AS m, var_samp(raw_rate) AS v FROM p),
c AS (SELECT m, v, CASE WHEN v IS NOT NULL AND v <> 0 THEN m * (1 - m) / v - 1 END AS c FROM st)
SELECT p.client_id, p.events, p.failed_events, p.raw_rate,
    CASE WHEN c.c IS NOT NULL AND c.c > 0
         THEN (p.failed_events + c.m * c.c) / (p.events + c.m * c.c + (1 - c.m) * c.c) ELSE p.raw_rate END AS shrunk_rate
FROM p, c
