-- Per client id: events and the share whose countries differ (neither being XX).
SELECT client_id, CAST(count(*) AS BIGINT) AS events,
    CAST(count_if(origin_country <> 'XX' AND destination_country <> 'XX' AND origin_country <> destination_country) AS BIGINT) AS cross_border_events,
    round(CAST(count_if(origin_country <> 'XX' AND destination_country <> 'XX' AND origin_country <> destination_country) AS DOUBLE) * 100 / count(*) * 100) / 100 AS cross_border_share
FROM clean_events GROUP BY 1
