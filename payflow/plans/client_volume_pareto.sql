-- Clients by volume with their cumulative share of all volume.
WITH s AS (SELECT client_id, total_volume FROM {{client_summary}} WHERE total_volume > 0)
SELECT client_id,
    CAST(row_number() OVER (ORDER BY total_volume DESC, client_id NULLS LAST) AS BIGINT) AS volume_rank,
    total_volume,
    sum(total_volume) OVER (ORDER BY total_volume DESC, client_id NULLS LAST ROWS UNBOUNDED PRECEDING) * 100.0
        / sum(total_volume) OVER () AS cumulative_share
FROM s
