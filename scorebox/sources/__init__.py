"""Readers and writers for match folders, CSV, Parquet tables and the shared scratch directory."""
