-- Amount per client and currency and its share of the client's volume over all currencies.
WITH t AS (
    SELECT client_id, currency, CAST(count(*) AS BIGINT) AS events, coalesce(sum(amount), 0) AS total_amount FROM clean_events GROUP BY 1, 2
)
SELECT client_id, currency, events, CAST(total_amount AS DECIMAL(38, 4)) AS total_amount,
    CAST(total_amount AS DOUBLE) * 100 / nullif(CAST(sum(total_amount) OVER (PARTITION BY client_id) AS DOUBLE), 0) AS volume_share
FROM t
