"""Aggregation of ball-by-ball data into per-player figures."""
