"""Publish, query, modify and validate the warehouse database."""
