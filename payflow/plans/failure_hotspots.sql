-- Combinations of one to three traits with at least 100 events that fail over twice as often as all events.
WITH traits AS (
    SELECT e.type, e.currency, e.origin_country, e.destination_country, coalesce(c.sector, 'unknown') AS sector,
        coalesce(c.contract_tier, 'unknown') AS contract_tier, hour(e.created_at) AS hour, e.status = 'failed' AS failed
    FROM clean_events e LEFT JOIN clean_clients c ON c.client_id = e.client_id
),
overall AS (SELECT count(*) AS n, count_if(failed) AS f FROM traits),
g AS (
    SELECT list_filter([
            CASE WHEN grouping(type) = 0 THEN 'type=' || type END,
            CASE WHEN grouping(currency) = 0 THEN 'currency=' || currency END,
            CASE WHEN grouping(origin_country) = 0 THEN 'origin_country=' || origin_country END,
            CASE WHEN grouping(destination_country) = 0 THEN 'destination_country=' || destination_country END,
            CASE WHEN grouping(sector) = 0 THEN 'sector=' || sector END,
            CASE WHEN grouping(contract_tier) = 0 THEN 'contract_tier=' || contract_tier END,
            CASE WHEN grouping(hour) = 0 THEN 'hour=' || hour END], lambda x: x IS NOT NULL) AS fixed,
        count(*) AS events, count_if(failed) AS failed_events
    FROM traits
    GROUP BY CUBE (type, currency, origin_country, destination_country, sector, contract_tier, hour)
)
SELECT array_to_string(fixed, ' & ') AS conditions, CAST(len(fixed) AS INTEGER) AS trait_count, CAST(events AS BIGINT) AS events,
    CAST(failed_events AS BIGINT) AS failed_events, (failed_events / events) / (f / n) AS lift
FROM g, overall
WHERE len(fixed) BETWEEN 1 AND 3 AND events >= 100 AND failed_events::HUGEINT * n > 2 * f::HUGEINT * events
