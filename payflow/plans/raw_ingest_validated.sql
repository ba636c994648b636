-- Raw payment events by column name, null tokens mapped to null, every row kept.
SELECT * FROM nt_events
