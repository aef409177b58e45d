"""Log ingestion, incremental table maintenance and delivery audits."""
