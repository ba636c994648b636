-- Clean layer in plain SQL (DuckDB dialect): the cleaning rules stated a second
-- time, independently of the Spark code, for tests to compare against. It defines the CTEs
-- clean_clients, clean_events and clean_retries, plus the intermediate
-- parsed_*, deduped_* and validated_* steps, over the raw views
-- client_accounts, payment_events and retry_logs.
WITH
nt_clients AS (
    SELECT
        CASE WHEN client_id IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE client_id END AS client_id,
        CASE WHEN client_name IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE client_name END AS client_name,
        CASE WHEN sector IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE sector END AS sector,
        CASE WHEN contract_tier IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE contract_tier END AS contract_tier,
        CASE WHEN sign_up_date IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE sign_up_date END AS sign_up_date,
        CASE WHEN notes IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE notes END AS notes
    FROM client_accounts
),
nt_events AS (
    SELECT
        CASE WHEN event_id IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE event_id END AS event_id,
        CASE WHEN client_id IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE client_id END AS client_id,
        CASE WHEN type IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE type END AS type,
        CASE WHEN amount IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE amount END AS amount,
        CASE WHEN currency IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE currency END AS currency,
        CASE WHEN status IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE status END AS status,
        CASE WHEN error_code IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE error_code END AS error_code,
        CASE WHEN origin_country IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE origin_country END AS origin_country,
        CASE WHEN destination_country IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE destination_country END AS destination_country,
        CASE WHEN created_at IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE created_at END AS created_at,
        CASE WHEN completed_at IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE completed_at END AS completed_at,
        CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
    FROM payment_events
),
nt_retries AS (
    SELECT
        CASE WHEN retry_id IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE retry_id END AS retry_id,
        CASE WHEN original_event_id IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE original_event_id END AS original_event_id,
        CASE WHEN retry_attempt IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE retry_attempt END AS retry_attempt,
        CASE WHEN retry_status IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE retry_status END AS retry_status,
        CASE WHEN retry_time IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE retry_time END AS retry_time,
        CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
    FROM retry_logs
),
parsed_clients AS (
    SELECT *,
        CASE WHEN regexp_full_match(sign_up_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN
            CASE WHEN regexp_matches(sign_up_date, '(Z|[+-]\d{2}:\d{2})$')
                 THEN CAST(TRY_CAST(sign_up_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                 ELSE TRY_CAST(sign_up_date AS TIMESTAMP) END
        END AS sign_up_date_ts
    FROM nt_clients
),
parsed_events AS (
    SELECT *,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN
            CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$')
                 THEN CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                 ELSE TRY_CAST(created_at AS TIMESTAMP) END
        END AS created_at_ts,
        CASE WHEN regexp_full_match(completed_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN
            CASE WHEN regexp_matches(completed_at, '(Z|[+-]\d{2}:\d{2})$')
                 THEN CAST(TRY_CAST(completed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                 ELSE TRY_CAST(completed_at AS TIMESTAMP) END
        END AS completed_at_ts
    FROM nt_events
),
parsed_retries AS (
    SELECT *,
        CASE WHEN regexp_full_match(retry_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN
            CASE WHEN regexp_matches(retry_time, '(Z|[+-]\d{2}:\d{2})$')
                 THEN CAST(TRY_CAST(retry_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
                 ELSE TRY_CAST(retry_time AS TIMESTAMP) END
        END AS retry_time_ts
    FROM nt_retries
),
deduped_clients AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY client_id
            ORDER BY sign_up_date_ts ASC NULLS LAST, client_name ASC NULLS LAST, sector ASC NULLS LAST,
                     contract_tier ASC NULLS LAST, notes ASC NULLS LAST, sign_up_date ASC NULLS LAST
        ) AS rn FROM parsed_clients
    ) WHERE rn = 1
),
deduped_events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY created_at_ts ASC NULLS LAST, client_id ASC NULLS LAST, type ASC NULLS LAST,
                     amount ASC NULLS LAST, currency ASC NULLS LAST, status ASC NULLS LAST,
                     error_code ASC NULLS LAST, origin_country ASC NULLS LAST,
                     destination_country ASC NULLS LAST, completed_at ASC NULLS LAST,
                     ingested_at ASC NULLS LAST, created_at ASC NULLS LAST
        ) AS rn FROM parsed_events
    ) WHERE rn = 1
),
deduped_retries AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY retry_id
            ORDER BY retry_time_ts ASC NULLS LAST, original_event_id ASC NULLS LAST,
                     retry_attempt ASC NULLS LAST, retry_status ASC NULLS LAST,
                     ingested_at ASC NULLS LAST, retry_time ASC NULLS LAST
        ) AS rn FROM parsed_retries
    ) WHERE rn = 1
),
validated_events AS (
    SELECT *,
        CASE WHEN event_id IS NULL OR client_id IS NULL OR created_at_ts IS NULL THEN 'missing_key' END AS reject_reason
    FROM deduped_events
),
validated_retries AS (
    SELECT *,
        CASE
            WHEN retry_id IS NULL OR original_event_id IS NULL OR retry_time_ts IS NULL THEN 'missing_key'
            WHEN NOT coalesce(regexp_full_match(replace(regexp_replace(replace(replace(retry_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{32}'), false) THEN 'bad_retry_id'
            WHEN NOT coalesce(regexp_full_match(replace(regexp_replace(replace(replace(original_event_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{32}'), false) THEN 'bad_event_ref'
            WHEN attempt_num IS NULL OR attempt_num NOT IN (1, 2, 3) THEN 'bad_attempt'
        END AS reject_reason
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(
                    regexp_replace(retry_attempt, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                    '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                 THEN TRY_CAST(regexp_replace(retry_attempt, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE)
            END AS attempt_num
        FROM deduped_retries
    )
),
stripped_clients AS (
    SELECT client_id,
        regexp_replace(
            regexp_replace(regexp_replace(client_name, '[._,\-]+', ' ', 'g'),
                           '[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'),
            '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name_s,
        lower(regexp_replace(sector, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS sector_s,
        lower(regexp_replace(contract_tier, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tier_s,
        sign_up_date_ts, notes
    FROM deduped_clients
),
clean_clients AS (
    SELECT client_id,
        array_to_string(list_transform(range(1, length(name_s) + 1), lambda i:
            CASE WHEN regexp_full_match(substring(name_s, i, 1), '\p{L}')
                  AND (i = 1 OR NOT regexp_full_match(substring(name_s, i - 1, 1), '\p{L}'))
                 THEN upper(substring(name_s, i, 1)) ELSE lower(substring(name_s, i, 1)) END), '') AS client_name,
        CASE WHEN sector_s IN ('credit', 'logistics', 'payroll', 'retail', 'services') THEN sector_s ELSE 'unknown' END AS sector,
        CASE WHEN tier_s IN ('basic', 'standard', 'premium', 'enterprise') THEN tier_s ELSE 'unknown' END AS contract_tier,
        sign_up_date_ts AS sign_up_date,
        notes
    FROM stripped_clients
),
stripped_events AS (
    SELECT event_id,
        regexp_replace(client_id, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS client_id,
        lower(regexp_replace(type, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS type_s,
        regexp_replace(amount, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS amount_s,
        upper(regexp_replace(currency, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS currency_s,
        lower(regexp_replace(status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS status_s,
        upper(regexp_replace(error_code, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS error_s,
        upper(regexp_replace(origin_country, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS origin_s,
        upper(regexp_replace(destination_country, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS destination_s,
        created_at_ts, completed_at_ts, ingested_at
    FROM validated_events
    WHERE reject_reason IS NULL
),
clean_events AS (
    SELECT event_id, client_id,
        CASE WHEN type_s IN ('pay_in', 'pay_out') THEN type_s ELSE 'unknown' END AS type,
        CASE WHEN regexp_full_match(amount_s, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(amount_s AS DECIMAL(18, 4)) END AS amount,
        CASE WHEN length(currency_s) = 3 THEN currency_s ELSE 'XXX' END AS currency,
        CASE WHEN status_s IN ('created', 'processing', 'completed', 'failed') THEN status_s ELSE 'unknown' END AS status,
        CASE WHEN error_s IS NULL OR error_s IN ('', 'NONE', 'NAN')
             THEN CASE WHEN status_s = 'failed' THEN 'UNKNOWN' ELSE 'NONE' END
             ELSE error_s END AS error_code,
        CASE WHEN length(origin_s) = 2 THEN origin_s ELSE 'XX' END AS origin_country,
        CASE WHEN length(destination_s) = 2 THEN destination_s ELSE 'XX' END AS destination_country,
        created_at_ts AS created_at,
        completed_at_ts AS completed_at,
        ingested_at
    FROM stripped_events
),
clean_retries AS (
    SELECT retry_id, original_event_id,
        CAST(attempt_num AS INTEGER) AS retry_attempt,
        CASE WHEN lower(regexp_replace(retry_status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('success', 'failed')
             THEN lower(regexp_replace(retry_status, '^[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
             ELSE 'unknown' END AS retry_status,
        retry_time_ts AS retry_time,
        ingested_at
    FROM validated_retries
    WHERE reject_reason IS NULL
)
