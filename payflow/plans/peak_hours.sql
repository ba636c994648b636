-- Top 10 hours by volume (null volume left out) and by failed events; earlier hour wins ties.
WITH s AS (SELECT * FROM {{event_time_series}}),
v AS (SELECT 'volume' AS ranking, row_number() OVER (ORDER BY total_volume DESC, timestamp) AS rk, timestamp, total_volume AS value FROM s WHERE total_volume IS NOT NULL),
f AS (SELECT 'failures' AS ranking, row_number() OVER (ORDER BY failed_count DESC, timestamp) AS rk, timestamp, CAST(failed_count AS DOUBLE) AS value FROM s)
SELECT ranking, CAST(rk AS INTEGER) AS rank, timestamp, value FROM v WHERE rk <= 10
UNION ALL
SELECT ranking, CAST(rk AS INTEGER), timestamp, value FROM f WHERE rk <= 10
