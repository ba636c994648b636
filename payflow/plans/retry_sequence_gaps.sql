-- Events whose clean retry attempts are not exactly 1..n, orphans included.
SELECT original_event_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT retry_attempt) AS BIGINT) AS distinct_attempts, max(retry_attempt) AS max_attempt
FROM clean_retries
GROUP BY original_event_id
HAVING NOT (count(*) = count(DISTINCT retry_attempt) AND count(*) = max(retry_attempt))
