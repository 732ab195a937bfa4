"""Ingestion jobs for source files and external labels."""
