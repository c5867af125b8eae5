"""Ingestion jobs that land raw files and load complete runs into a store."""
