"""Audits of data that was rejected, dropped or double-counted during ingestion and in the marts."""
