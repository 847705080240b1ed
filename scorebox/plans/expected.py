"""DuckDB reference queries that define each job's expected output, independently of the Spark code.

``sql/<module>/<job>.sql`` reads the data directory's tables as views with the same names. It may
also reference the CTEs in ``sql/shared``, which are prepended to it.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }


def list_jobs_with_sql() -> list[str]:
    """List the jobs that have an exact reference query."""
    return list(_find_sql_files())


def with_shared_queries(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    shared_ctes = ",\n".join(
        path.read_text("utf-8").strip()
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query})"


def expected_sql(job_name: str) -> str:
    """Return a self-contained query for the job's expected output."""
    return with_shared_queries(_find_sql_files()[job_name].read_text("utf-8"))
