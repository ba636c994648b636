-- Retries, successes and success rate per attempt number, orphans included.
SELECT retry_attempt, CAST(count(*) AS BIGINT) AS retries, CAST(count_if(retry_status = 'success') AS BIGINT) AS successes,
    round(CAST(count_if(retry_status = 'success') AS DOUBLE) * 100 / count(*) * 100) / 100 AS success_rate
FROM clean_retries GROUP BY 1
