"""Ingestion of raw lines into typed tables, and data quality checks on the feeds."""
