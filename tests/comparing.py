"""Compare Spark results with DuckDB results or with a test's expected rows."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa

from scorebox.plans.catalogue import discover_jobs
from scorebox.plans.expected import expected_sql, with_shared_queries
from scorebox.sources.schemas import TABLE_SCHEMAS

# Free-text columns that the reference SQL does not specify.
UNSPECIFIED_COLUMNS = ("detail",)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query(data_dir, statement):
    """Run a DuckDB query over the folder's tables and the shared queries, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_queries(statement)).fetchall()


def collect_rows(df):
    """Collect a Spark DataFrame or an Arrow table as a list of tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, in any order and with a float tolerance."""
    actual, expected = [
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_job_matches_sql(spark, name, data_dir):
    """Assert that a job's schema and rows match its reference SQL, and return the row count."""
    actual = (
        discover_jobs()[name](spark, str(data_dir)).drop(*UNSPECIFIED_COLUMNS).toArrow()
    )
    expected = connect_duckdb(data_dir).sql(expected_sql(name)).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_same_rows(actual, expected)
    return actual.num_rows


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return found == wanted
