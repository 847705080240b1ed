"""Stage intermediate results in shared storage, so executor loss recomputes at most one step."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.sources.scratch import new_scratch_path, temporary_folder

Stage = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so check page sizes often and keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
}


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the rows to a scratch table, retained because results read from it lazily."""
    return written(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def temporary_stages(spark: SparkSession, **options: str) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose tables are deleted when the context exits."""
    stage_ids = itertools.count()
    with temporary_folder(spark, "corpus") as folder:
        yield lambda rows: written(rows, f"{folder}/{next(stage_ids)}", **options)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count. Intended for staged DataFrames with only a few numeric columns.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def written(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write the rows to a new folder and read them back, letting Spark clean up shuffle files."""
    _write(rows, folder, "errorifexists", options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_sequentially(
    parts: Sequence[DataFrame], folder: str, **options: str
) -> DataFrame:
    """Like :func:`written`, but write a table in parts so only one has shuffle files at a time.

    File names sort in part order, and only the last part writes the ``_SUCCESS`` marker.
    """
    for index, part in enumerate(parts):
        part_options = {
            "mapreduce.output.basename": f"part-{index:05d}",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": str(
                index == len(parts) - 1
            ),
        }
        _write(
            part, folder, "append" if index else "errorifexists", options | part_options
        )
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(folder)


def _write(rows: DataFrame, folder: str, mode: str, options: Mapping[str, str]) -> None:
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.options(**_PARQUET_OPTIONS, **options).parquet(folder, mode)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
