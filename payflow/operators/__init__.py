"""DataFrame -> DataFrame operators for cleaning, audits, reports and insights."""
