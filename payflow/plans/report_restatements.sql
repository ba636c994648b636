-- Each day's figures in the table as it was known at the end of the next day, and in the final table.
WITH days AS (SELECT DISTINCT CAST(created_at_ts AS DATE) AS d FROM parsed_events WHERE created_at_ts IS NOT NULL),
known AS (
    SELECT days.d, p.*, row_number() OVER (
        PARTITION BY days.d, event_id
        ORDER BY created_at_ts ASC NULLS LAST, client_id ASC NULLS LAST, type ASC NULLS LAST,
                 amount ASC NULLS LAST, currency ASC NULLS LAST, status ASC NULLS LAST,
                 error_code ASC NULLS LAST, origin_country ASC NULLS LAST,
                 destination_country ASC NULLS LAST, completed_at ASC NULLS LAST,
                 ingested_at ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM days JOIN parsed_events p ON CAST(p.ingested_at AS TIMESTAMP) < CAST(days.d + 2 AS TIMESTAMP)
    -- Only events that have a copy of the day can be in its figures.
    WHERE event_id IN (SELECT q.event_id FROM parsed_events q WHERE CAST(q.created_at_ts AS DATE) = days.d)
),
spaces AS (SELECT '[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+' AS s),
early AS (
    SELECT d, count(*) AS n, count_if(lower(regexp_replace(status, '^' || s || '|' || s || '$', '', 'g')) = 'failed') AS f,
        sum(CASE WHEN regexp_full_match(regexp_replace(amount, '^' || s || '|' || s || '$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                 THEN TRY_CAST(regexp_replace(amount, '^' || s || '|' || s || '$', '', 'g') AS DECIMAL(18, 4)) END) AS v
    FROM known, spaces
    WHERE rn = 1 AND event_id IS NOT NULL AND client_id IS NOT NULL AND CAST(created_at_ts AS DATE) = d
    GROUP BY d
),
final AS (
    SELECT CAST(created_at AS DATE) AS d, count(*) AS n, count_if(status = 'failed') AS f, sum(amount) AS v
    FROM clean_events GROUP BY 1
)
SELECT coalesce(e.d, f.d) AS event_date, CAST(coalesce(e.n, 0) AS BIGINT) AS early_events, CAST(coalesce(f.n, 0) AS BIGINT) AS final_events,
    coalesce(CAST(e.v AS DOUBLE), 0) AS early_volume, coalesce(CAST(f.v AS DOUBLE), 0) AS final_volume,
    CAST(coalesce(e.f, 0) AS BIGINT) AS early_failed, CAST(coalesce(f.f, 0) AS BIGINT) AS final_failed
FROM early e FULL JOIN final f ON e.d = f.d
