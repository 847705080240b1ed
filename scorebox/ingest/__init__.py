"""Ingest match documents into validated relational tables."""
