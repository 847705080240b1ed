"""Read a CSV file in parallel, even when its quoted fields contain line breaks.

A line break ends a record only outside quotes, and the quote state depends on all preceding input.
The file is therefore read in two passes, in blocks of whole lines. The first pass computes, for
both possible initial quote states of each block, its first record offset and its final quote state.
A running count over this metadata resolves each block's actual initial state. The second pass
parses the splits between the resulting record boundaries independently. No data rows are shuffled.

A quote opens a quoted field only at the start of a field; elsewhere outside quotes it is a literal.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebox.sources import filesystem
from scorebox.sources.scratch import materialize

_REST_OF_QUOTED = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\r\n])"' + _REST_OF_QUOTED + rb'|(?<=[^,\r\n])"'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|' + _QUOTE + rb")*+")
_REST_OF_FIELD = re.compile(_REST_OF_QUOTED)
_REST_OF_RECORD = re.compile(rb'(?:[^"\n]++|' + _QUOTE + rb")*+\n")
_LOOK_AHEAD_BYTES = 1 << 14
_BLOCK_METADATA_SCHEMA = """
    path STRING, size BIGINT, block BIGINT, start BIGINT, start_if_quoted BIGINT,
    ends_quoted BOOLEAN, ends_quoted_if_quoted BOOLEAN
"""


def read_header(path: str) -> list[str]:
    """Read the header's column names, appending the column index to empty or duplicate names."""
    with io.TextIOWrapper(_open_file(path), "utf-8-sig", newline="") as stream:
        names = next(filter(None, csv.reader(stream)), [""])
    return [
        name if name and names.count(name) == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def read_in_splits(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    columns: Sequence[str],
    block_bytes: int,
) -> DataFrame:
    """Read each file's records as strings, skipping headers. ``file_sizes`` is keyed by qualified path."""
    files = spark.createDataFrame(
        pa.table({"path": list(file_sizes), "size": list(file_sizes.values())})
    )
    num_blocks = sum(size // block_bytes + 1 for size in file_sizes.values())
    blocks = files.withColumn(
        "block", F.expr(f"explode(sequence(0, size DIV {block_bytes:d}))")
    )
    blocks = blocks.repartition(num_blocks)
    splits = materialize(
        _compute_splits(
            blocks.mapInArrow(
                partial(_scan_blocks, block_bytes), _BLOCK_METADATA_SCHEMA
            )
        )
    )
    fields = [f"field_{index}" for index in range(len(columns))]
    schema = ", ".join(f"{field} STRING" for field in fields)
    return (
        splits.repartition(num_blocks)
        .mapInArrow(partial(_parse_splits, fields), schema)
        .toDF(*columns)
    )


def _compute_splits(block_metadata: DataFrame) -> DataFrame:
    """Compute record-aligned (path, start, end) splits. The windows process one row per block.

    A block with an odd number of quotes toggles the quote state. A block whose final state does not
    depend on its initial state, which a literal quote can cause, resets the state.
    """
    file_window = Window.partitionBy("path").orderBy("block")
    ends_quoted = F.col("ends_quoted")
    ends_quoted_if_quoted = F.col("ends_quoted_if_quoted")
    with_flips = block_metadata.withColumn(
        "flips", F.count_if(ends_quoted > ends_quoted_if_quoted).over(file_window)
    )
    reset_state = F.when(
        ends_quoted == ends_quoted_if_quoted, ends_quoted.cast("int") + F.col("flips")
    )
    last_reset = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(file_window), F.lit(0)
    )
    quote_states = with_flips.withColumn(
        "quoted", (last_reset + F.col("flips")) % 2 == 1
    )

    has_unclosed_quote = F.col("quoted") & F.isnull(F.lead("block").over(file_window))
    start = (
        F.when(
            has_unclosed_quote,
            F.raise_error(F.concat("path", F.lit(" ends inside quotes."))),
        )
        .when(F.lag("quoted").over(file_window), F.col("start_if_quoted"))
        .otherwise(F.col("start"))
    )
    split_starts = quote_states.withColumn("start", start).where("start < size")
    end = F.coalesce(F.lead("start").over(file_window), "size")
    return split_starts.select("path", "start", end.alias("end"))


def _scan_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's offsets and quote states. A line belongs to the block it starts in."""
    for block in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        path, size, block_index = block.to_pylist()[0].values()
        with _open_file(path) as file:
            start, end = (
                _find_line_start(file, size, n * block_bytes)
                for n in (block_index, block_index + 1)
            )
            lines = _read_byte_range(file, start, end)
        field_match = _REST_OF_FIELD.match(lines)
        record_match = field_match and _REST_OF_RECORD.match(lines, field_match.end())
        metadata = {
            "start": pa.array([start]),
            "start_if_quoted": pa.array(
                [record_match and start + record_match.end()], pa.int64()
            ),
            "ends_quoted": pa.array([_ends_quoted(lines, 0)]),
            "ends_quoted_if_quoted": pa.array(
                [not field_match or _ends_quoted(lines, field_match.end())]
            ),
        }
        yield pa.record_batch(
            [*block.columns, *metadata.values()], [*block.column_names, *metadata]
        )


def _parse_splits(
    fields: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(fields, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
    )
    for path, start, end in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open_file(path) as file:
            # Prepend an empty line so Arrow does not strip a record's leading U+FEFF as a BOM.
            data = b"\n" + _read_byte_range(file, start, end)
        read_options = arrow_csv.ReadOptions(
            column_names=fields, block_size=len(data) + 1, use_threads=False
        )
        parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
        table = arrow_csv.read_csv(
            pa.BufferReader(data), read_options, parse_options, convert_options
        )
        yield from table[1 if start == 0 else 0 :].to_batches()


def _ends_quoted(lines: bytes, unquoted_offset: int) -> bool:
    return _UP_TO_OPEN_QUOTE.match(lines, unquoted_offset).end() < len(lines)


def _open_file(path: str) -> pa.NativeFile:
    file_system, arrow_path = filesystem.resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    return data if start else data.removeprefix(codecs.BOM_UTF8)


def _find_line_start(file: pa.NativeFile, size: int, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for pos in range(offset - 1, size, _LOOK_AHEAD_BYTES):
        if (
            newline_index := file.read_at(min(_LOOK_AHEAD_BYTES, size - pos), pos).find(
                b"\n"
            )
        ) >= 0:
            return pos + newline_index + 1
    return size
