-- Raw event messages each stripped client id sends more than once (null ids form one group).
SELECT client_id, raw_rows, distinct_events, raw_rows - distinct_events AS repeated_rows FROM (
    SELECT regexp_replace(client_id, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS client_id,
           CAST(count(*) AS BIGINT) AS raw_rows,
           CAST(count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_events
    FROM nt_events
    GROUP BY 1
) WHERE raw_rows - distinct_events > 0
