-- How far each client's balance of completed payments in a currency ever falls below zero.
WITH m AS (
    SELECT client_id, currency, coalesce(completed_at, created_at) AS t, count(*) AS n, sum(CASE type WHEN 'pay_in' THEN amount ELSE -amount END) AS d
    FROM clean_events WHERE status = 'completed' AND type IN ('pay_in', 'pay_out') AND amount IS NOT NULL GROUP BY 1, 2, 3
),
b AS (SELECT *, sum(d) OVER (PARTITION BY client_id, currency ORDER BY t) AS balance FROM m),
l AS (SELECT client_id, currency, sum(n) AS payments, sum(d) AS closing, min(balance) AS low FROM b GROUP BY 1, 2)
SELECT l.client_id, l.currency, CAST(payments AS BIGINT) AS payments, CAST(closing AS DECIMAL(38, 4)) AS closing_balance,
    CAST(greatest(-low, 0) AS DECIMAL(38, 4)) AS funding_need,
    (SELECT min(t) FROM b WHERE b.client_id = l.client_id AND b.currency = l.currency AND b.balance = l.low AND l.low < 0) AS lowest_at
FROM l
