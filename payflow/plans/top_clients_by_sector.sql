-- The five clients with the largest volume in each sector.
WITH r AS (
    SELECT sector, client_id, total_volume,
        row_number() OVER (PARTITION BY sector ORDER BY total_volume DESC, client_id NULLS LAST) AS rk
    FROM {{client_summary}}
)
SELECT sector, CAST(rk AS INTEGER) AS rank, client_id, total_volume FROM r WHERE rk <= 5
