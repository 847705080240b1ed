"""Lightweight metadata operations on any file system that the Spark session can read."""

from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class MissingInputError(AnalysisException, FileNotFoundError):
    """Raised when an input is missing. Catchable as FileNotFoundError or AnalysisException."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map qualified path to size for a file or a directory's part files, skipping empty files."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingInputError(f"There is no file or folder {path}.")
    return {
        status.getPath().toString(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
        and status.getLen()
        and status.getPath().getName()[0] not in "_."
    }


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` result, for use in tasks."""
    if qualified_path.startswith("/"):
        return FileSystem.from_uri(qualified_path)
    return FileSystem.from_uri(
        quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small UTF-8 file, by default failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file, or return False if the destination exists. This is atomic on HDFS."""
    (file_system, src), (_, dst) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    if not file_system.exists(dst) and file_system.rename(src, dst):
        return True
    if not file_system.exists(dst):
        raise OSError(f"Cannot rename {path} to {new_path}.")
    return False
