"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Source = TypeVar("Source")
Built = TypeVar("Built")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return an iterator of slices, one per run of equal values."""
    offsets = [*find_run_starts(values).tolist(), len(values)]
    return map(slice, offsets, offsets[1:])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    return iter_run_slices(lengths_to_offsets(sizes)[:-1] // limit)


def small_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[chunk] for chunk in split_by_size(sizes, target_bytes))
        release_memory()


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the operating system.

    Neither allocator can reuse memory retained by the other, and a Python worker outlives its
    task, so it would otherwise hold the sum of both peaks for the rest of the application.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Call :func:`release_memory` after computing a group, and return its result unchanged."""
    release_memory()
    return result


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of the values between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_column(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a :func:`packed` column into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def cache_per_worker(
    spark: SparkSession, source: Source, factory: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes ``factory(source)`` once per Python worker.

    Workers reuse broadcast values across tasks, so the result is cached inside the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create
