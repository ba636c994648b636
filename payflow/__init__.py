"""payflow: payment-event analytics on Spark.

Reads raw client, payment-event and retry tables, cleans them (UTC times,
earliest-copy deduplication, normalised names, categories and codes,
validated keys), measures their quality and builds per-client, hourly and
daily reports, all as DataFrame operators built from Spark's own functions.
"""

__version__ = "0.1.0"
