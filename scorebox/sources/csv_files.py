"""CSV I/O that preserves surrounding whitespace, commas, quotes, backslashes and line breaks."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebox.functions.sql_text import quoted
from scorebox.sources import filesystem
from scorebox.sources.csv_splits import read_header, read_in_splits

# RFC 4180: a header line, with quotes inside a field escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a directory of CSV part files, with both null and '' written as empty fields.

    Overwrites a previous export. Raises FileExistsError if the directory contains anything else.
    """
    for name in filesystem.list_names(df.sparkSession, folder):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an earlier export."
            )
    df.write.options(**_CSV_OPTIONS, emptyValue="").mode("overwrite").csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Read a CSV file or a directory of part files, failing if it is missing or malformed.

    Without a schema, column names come from the header and all columns are strings, since type
    inference would turn the id '1e000002' into 100. Empty fields are null. Files of any size are
    read with one task per ``block_bytes``, except compressed files, which are not splittable.
    """
    file_sizes = filesystem.file_sizes(spark, path)
    if not file_sizes or any(
        name.endswith(_COMPRESSED_SUFFIXES) for name in file_sizes
    ):
        return read_csv_parts(spark, path, schema)
    if schema is None:
        return read_in_splits(
            spark, file_sizes, read_header(min(file_sizes)), block_bytes
        )
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = read_in_splits(spark, file_sizes, parsed_schema.names, block_bytes)
    return raw_df.select(
        *[F.col(quoted(field.name)).cast(field.dataType) for field in parsed_schema]
    )


def read_csv_parts(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read like :func:`read_csv`, but in one pass with one task per file. Suitable for exports."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(path, schema=schema)
