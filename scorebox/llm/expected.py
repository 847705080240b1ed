"""Brute-force DuckDB reference queries for the expected output of some jobs, assuming unique IDs."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text("utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text("utf-8")
FILL_IN_MIDDLE_SQL = (_SQL_DIR / "fill_in_middle.sql").read_text("utf-8")
BEST_COLLOCATIONS_SQL = (_SQL_DIR / "best_collocations.sql").read_text("utf-8")
