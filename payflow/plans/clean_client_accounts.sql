-- The clean table, as the cleaning job writes it.
SELECT * FROM clean_clients
