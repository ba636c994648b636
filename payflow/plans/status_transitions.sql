-- Status of the first and last received copy of resent events (non-null ids with two or more copies).
WITH c AS (
    SELECT event_id,
        CASE WHEN lower(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
                  IN ('created', 'processing', 'completed', 'failed')
             THEN lower(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
             ELSE 'unknown' END AS clean_status,
        row_number() OVER w AS first_rn,
        count(*) OVER (PARTITION BY event_id) AS copies,
        row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, client_id DESC NULLS FIRST, type DESC NULLS FIRST,
            amount DESC NULLS FIRST, currency DESC NULLS FIRST, status DESC NULLS FIRST, error_code DESC NULLS FIRST,
            origin_country DESC NULLS FIRST, destination_country DESC NULLS FIRST, created_at DESC NULLS FIRST,
            completed_at DESC NULLS FIRST) AS last_rn
    FROM nt_events
    WHERE event_id IS NOT NULL
    WINDOW w AS (PARTITION BY event_id ORDER BY ingested_at, client_id NULLS LAST, type NULLS LAST, amount NULLS LAST,
        currency NULLS LAST, status NULLS LAST, error_code NULLS LAST, origin_country NULLS LAST,
        destination_country NULLS LAST, created_at NULLS LAST, completed_at NULLS LAST)
)
SELECT f.clean_status AS first_status, l.clean_status AS last_status, CAST(count(*) AS BIGINT) AS events
FROM c f JOIN c l ON f.event_id = l.event_id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.copies >= 2
GROUP BY 1, 2
