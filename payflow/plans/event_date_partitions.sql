-- Size and time range of each UTC creation-date partition of the clean events.
SELECT CAST(created_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS events,
    min(created_at) AS first_created, max(created_at) AS last_created
FROM clean_events GROUP BY 1
