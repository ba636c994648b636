-- Per-client report: volume, status mix, failure, completion delay and retries.
WITH per_event AS (
    SELECT original_event_id,
        count(*) AS retries,
        count_if(retry_status = 'success') AS successful_retries,
        count_if(retry_status = 'failed') AS failed_retries
    FROM clean_retries
    GROUP BY original_event_id
),
ev AS (
    SELECT e.*,
        coalesce(p.retries, 0) AS retries,
        coalesce(p.successful_retries, 0) AS successful_retries,
        coalesce(p.failed_retries, 0) AS failed_retries
    FROM clean_events e LEFT JOIN per_event p ON e.event_id = p.original_event_id
),
m AS (
    SELECT client_id,
        CAST(count(*) AS BIGINT) AS total_events,
        CAST(sum(amount) AS DOUBLE) AS total_volume,
        CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_transaction_amount,
        CAST(count_if(status = 'completed') AS BIGINT) AS completed_events,
        CAST(count_if(status = 'failed') AS BIGINT) AS failed_events,
        CAST(count_if(status = 'processing') AS BIGINT) AS processing_events,
        CAST(count_if(status = 'created') AS BIGINT) AS created_events,
        CAST(sum(retries) AS BIGINT) AS total_retries,
        CAST(sum(successful_retries) AS BIGINT) AS successful_retries,
        CAST(sum(failed_retries) AS BIGINT) AS failed_retries,
        round(CAST(count_if(type = 'pay_in') AS DOUBLE) * 100 / count(*) * 100) / 100 AS pay_in_ratio,
        round(CAST(count_if(type = 'pay_out') AS DOUBLE) * 100 / count(*) * 100) / 100 AS pay_out_ratio,
        round(CAST(count_if(status = 'failed') AS DOUBLE) * 100 / count(*) * 100) / 100 AS fail_rate,
        round(CAST(sum(epoch_us(completed_at) - epoch_us(created_at)) AS DOUBLE)
              / nullif(count(epoch_us(completed_at) - epoch_us(created_at)), 0) / 3600000000.0 * 100) / 100 AS avg_delay_hours,
        round(CAST(count_if(retries > 0) AS DOUBLE) * 100 / count(*) * 100) / 100 AS retry_rate
    FROM ev
    GROUP BY client_id
)
SELECT c.client_id, c.client_name, c.sector, c.contract_tier, c.sign_up_date,
    coalesce(m.total_events, 0) AS total_events,
    coalesce(m.total_volume, 0) AS total_volume,
    coalesce(m.avg_transaction_amount, 0) AS avg_transaction_amount,
    coalesce(m.completed_events, 0) AS completed_events,
    coalesce(m.failed_events, 0) AS failed_events,
    coalesce(m.processing_events, 0) AS processing_events,
    coalesce(m.created_events, 0) AS created_events,
    coalesce(m.total_retries, 0) AS total_retries,
    coalesce(m.successful_retries, 0) AS successful_retries,
    coalesce(m.failed_retries, 0) AS failed_retries,
    coalesce(m.pay_in_ratio, 0) AS pay_in_ratio,
    coalesce(m.pay_out_ratio, 0) AS pay_out_ratio,
    coalesce(m.fail_rate, 0) AS fail_rate,
    coalesce(m.avg_delay_hours, 0) AS avg_delay_hours,
    m.retry_rate
FROM clean_clients c LEFT JOIN m ON c.client_id = m.client_id
