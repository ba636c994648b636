-- Percentage of the other active clients of the same sector and tier that have a lower value.
WITH s AS (SELECT * FROM {{client_summary}} WHERE total_events > 0),
c AS (
    SELECT a.client_id, a.sector, a.contract_tier, count(b.client_id) AS peers,
        count_if(b.total_volume < a.total_volume) AS v, count_if(b.fail_rate < a.fail_rate) AS f,
        count_if(b.avg_delay_hours < a.avg_delay_hours) AS d, count_if(b.retry_rate < a.retry_rate) AS r
    FROM s a LEFT JOIN s b ON a.sector = b.sector AND a.contract_tier = b.contract_tier AND a.client_id <> b.client_id
    GROUP BY ALL
)
SELECT client_id, sector, contract_tier, CAST(peers AS BIGINT) AS peers,
    round(CAST(v AS DOUBLE) * 100 / nullif(peers, 0) * 100) / 100 AS volume_percentile,
    round(CAST(f AS DOUBLE) * 100 / nullif(peers, 0) * 100) / 100 AS fail_rate_percentile,
    round(CAST(d AS DOUBLE) * 100 / nullif(peers, 0) * 100) / 100 AS delay_percentile,
    round(CAST(r AS DOUBLE) * 100 / nullif(peers, 0) * 100) / 100 AS retry_rate_percentile
FROM c
