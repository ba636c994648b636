-- The streamed result equals the batch result over all rows received.
SELECT * FROM {{clean_payment_events}}
