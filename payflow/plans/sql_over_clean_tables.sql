-- The default question over the clean tables: events and volume per client sector and status.
SELECT c.sector, e.status, count(*) AS events, CAST(sum(e.amount) AS DOUBLE) AS volume
FROM clean_events e JOIN clean_clients c ON e.client_id = c.client_id
GROUP BY c.sector, e.status
