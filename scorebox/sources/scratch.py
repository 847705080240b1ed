"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import posixpath
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scorebox.sources.filesystem import exists, resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_dir_lock = threading.Lock()
_owned_dirs: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for ``checkpoint()``.

    Only a local session may leave it unset; it gets a temporary folder that lasts until exit.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _create_local_dir(context.master)
            )
    return configured_dir or context.getCheckpointDir()


def _create_local_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="scorebox-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively when the context exits."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def own_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Register and yield a new directory path that this run may delete. Deletes it on error."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} is not new.")
    _owned_dirs.add(folder)
    try:
        yield folder
    except Exception:
        remove_owned_path(spark, folder)
        raise


def list_owned_dirs(prefix: str) -> list[str]:
    """List the remaining :func:`own_folder` directories whose paths start with ``prefix``."""
    return [folder for folder in _owned_dirs.copy() if folder.startswith(prefix)]


def remove_owned_path(spark: SparkSession, path: str) -> bool:
    """Delete an :func:`own_folder` directory or a path under one. Otherwise just return False."""
    segments = path.split("/")
    ancestors = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
    if ".." in segments or _owned_dirs.isdisjoint(ancestors):
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    _owned_dirs.discard(path)
    return True


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is read several times, to avoid recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Iterative jobs use this instead of a checkpoint: a table gives the planner an accurate size for
    join selection, whereas a checkpoint inherits an estimate that is squared by every self-join.
    If ``parent_dir`` is a :func:`temporary_folder`, the table is deleted along with it.
    """
    folder = posixpath.join(
        parent_dir or get_checkpoint_dir(rows.sparkSession), f"step-{uuid.uuid4().hex}"
    )
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def saved_and_measured(
    rows: DataFrame, parent_dir: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_cols), parent_dir),
        observation.get,
    )


@contextmanager
def partitioned(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache materialized rows partitioned and sorted by ``key``, so repeated joins don't shuffle them.

    The rows are unpersisted on exit. Lost partitions are recomputed from the materialized table.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
