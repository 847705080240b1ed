"""Structured Streaming jobs for the live ball feed and incoming match files."""
