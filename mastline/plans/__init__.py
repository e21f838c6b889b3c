"""Warehouse pipeline: raw table ingestion, staging models and marts, data quality checks, and build orchestration."""
