-- Clean events after upserting the later batch: equal to cleaning all rows at once.
SELECT * FROM {{clean_payment_events}}
