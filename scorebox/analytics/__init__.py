"""Reports over the stored tables.

Every function takes tables as DataFrames, whether from a dataset, a database or a data directory.
Identical rows are deduplicated, rows with no matching ball are excluded, and strings are compared
exactly.
"""
