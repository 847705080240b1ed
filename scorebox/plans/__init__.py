"""End-to-end jobs over a directory of Parquet tables, each a function of (spark, data_dir).

Jobs that persist data write to a new directory under the shared scratch directory and read their
result back from there. The files in ``sql/`` specify each job's expected output.
"""
