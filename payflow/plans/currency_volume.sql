-- Events and amounts per currency and direction, never converting currencies.
SELECT currency, type, CAST(count(*) AS BIGINT) AS events, CAST(count(amount) AS BIGINT) AS amounts,
    CAST(sum(amount) AS DECIMAL(38, 4)) AS total_amount, CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
    CAST(count_if(amount < 0) AS BIGINT) AS negative_amounts
FROM clean_events GROUP BY 1, 2
