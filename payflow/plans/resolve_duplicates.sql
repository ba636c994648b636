-- Copies of each repeated non-null event id ranked by status priority, creation time, then raw columns.
WITH c AS (
    SELECT *,
        CASE WHEN lower(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
                  IN ('created', 'processing', 'completed', 'failed')
             THEN lower(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
             ELSE 'unknown' END AS clean_status,
        count(*) OVER (PARTITION BY event_id) AS copies
    FROM parsed_events
    WHERE event_id IS NOT NULL
),
r AS (
    SELECT event_id, clean_status, created_at_ts, ingested_at,
        row_number() OVER (PARTITION BY event_id ORDER BY
            CASE clean_status WHEN 'completed' THEN 0 WHEN 'failed' THEN 1 WHEN 'processing' THEN 2 WHEN 'created' THEN 3 ELSE 4 END,
            created_at_ts NULLS LAST, client_id NULLS LAST, type NULLS LAST, amount NULLS LAST, currency NULLS LAST,
            status NULLS LAST, error_code NULLS LAST, origin_country NULLS LAST, destination_country NULLS LAST,
            completed_at NULLS LAST, ingested_at NULLS LAST, created_at NULLS LAST) AS rn
    FROM c
    WHERE copies >= 2
)
SELECT event_id, CAST(rn AS INTEGER) AS rank, rn = 1 AS is_winner, clean_status AS status,
       created_at_ts AS created_at, ingested_at
FROM r
