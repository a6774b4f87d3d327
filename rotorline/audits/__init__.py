"""Audits of data quality and of the ingestion pipeline from the logs to the table."""
