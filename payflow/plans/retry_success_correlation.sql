-- Pearson correlation of retry rate and unrounded retry success rate over clients with retries.
WITH s AS (SELECT * FROM {{client_summary}} WHERE total_retries > 0),
g AS (
    SELECT count(*) AS n, corr(retry_rate, successful_retries * 100.0 / total_retries) AS r,
        stddev_pop(retry_rate) AS sx, stddev_pop(successful_retries * 100.0 / total_retries) AS sy
    FROM s
)
SELECT CAST(n AS BIGINT) AS clients, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r END AS correlation FROM g
