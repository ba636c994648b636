-- Every raw row accounted for: duplicates, validation rejects and clean rows per table.
WITH c AS (
    SELECT 'clients' AS table_name, (SELECT count(*) FROM nt_clients) AS raw_rows,
        (SELECT count(*) FROM deduped_clients) AS groups, (SELECT count(*) FROM clean_clients) AS clean_rows
    UNION ALL
    SELECT 'events', (SELECT count(*) FROM nt_events), (SELECT count(*) FROM deduped_events), (SELECT count(*) FROM clean_events)
    UNION ALL
    SELECT 'retries', (SELECT count(*) FROM nt_retries), (SELECT count(*) FROM deduped_retries), (SELECT count(*) FROM clean_retries)
)
SELECT table_name, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_rows - groups AS BIGINT) AS duplicate_rows,
    CAST(groups - clean_rows AS BIGINT) AS rejected_rows, CAST(clean_rows AS BIGINT) AS clean_rows
FROM c
